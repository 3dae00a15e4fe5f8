"""Like product cards against comparing all pairs, on invented cards."""

from __future__ import annotations

import random
import re
import unicodedata

import pytest

from shelfwise.plans.product_cards import near_duplicate_products


def _phrases(name, description):
    text = unicodedata.normalize("NFD", f"{name or ''} {description or ''}")
    words = re.findall(r"[^\W_]+", "".join(c for c in text if unicodedata.category(c) != "Mn").lower())
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_equals_comparing_all_pairs(spark, least):
    rng = random.Random(11)
    words = ["Été", "ete", "run", "Shoe", "靴", "soft", "2024", "light", "grip", "blue"]
    returns = "Returns are free within thirty days of delivery in all our shops."
    cards = []
    for model in range(110):
        text = rng.choices(words, k=rng.randint(1, 30))
        for number in (f"M{model}", f"m{model}", f"M{model}"):  # renumbered, and a second card of the same number
            own = [w if rng.random() < 0.95 else rng.choice(words) for w in text]
            cards.append((number, " ".join(own[:4]).upper(), ", ".join(own[4:]) + rng.choice(["", f". {returns}"]), rng.choice(["Red", "Red", "red", None])))
    cards += [("Z1", None, None, "Red"), ("Z2", "same three words", None, "Red"), ("Z3", None, "Same, three: WORDS", "Red"), ("Z4", "only two", "", "Red"), ("Z5", "only two", "", "Red")]
    rng.shuffle(cards)
    rows = [(i, "XX", *card) for i, card in enumerate(cards)]
    frame = spark.createDataFrame(rows, "card_id bigint, country_code string, model_number string, product_name string, description string, color string")
    want = {}
    for i, _, model_a, name_a, text_a, color_a in rows:
        for j, _, model_b, name_b, text_b, color_b in rows[i + 1:]:
            a, b = _phrases(name_a, text_a), _phrases(name_b, text_b)
            if a and b and color_a is not None and color_a == color_b and model_a != model_b and len(a & b) >= least * len(a | b):
                want[i, j, model_a, model_b] = len(a & b) / len(a | b)
    got = {tuple(r)[:4]: r.similarity for r in near_duplicate_products(frame, least).collect()}
    assert len(want) > 10 and got == want
    assert near_duplicate_products(frame.limit(0)).count() == 0
