"""URL rules, licence notices and secrets on invented rows."""

from __future__ import annotations

import base64
import gzip
import math
import random
import re
import urllib.parse

from shelfwise.llm.license_scan import Notice, license_digest, scan_licenses
from shelfwise.llm.secret_scan import Span, hidden_secrets, plain_secrets, scan_secrets, secret_digest
from shelfwise.llm.url_rules import judge_urls


def test_urls(spark):
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "http://WWW.Example.NET/en/1?q": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.com/de/#f": ("example.com", "/de/", "example.com/de/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://casino.example.com/": ("casino.example.com", "/", None, "block"),
        "http://casinos.example.com/?u=x://b.net/": ("casinos.example.com", "/", None, "allow"),
        "https://x.example.com/casino": ("x.example.com", "/casino", None, "block"),
        "https://x.example.com/casino?page=2": ("x.example.com", "/casino", None, "block"),
        "https://x.example.com/poker#top": ("x.example.com", "/poker", None, "block"),
        "a.net/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate([*cases, *cases])], "page_id int, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages).collect()}
    assert got == dict(enumerate([*cases.values(), *cases.values()]))
    assert judge_urls(pages.limit(0)).count() == 0


def test_urls_against_long_rule_lists(spark):
    rng = random.Random(3)
    name = lambda: rng.choice("abcdefgh") + str(rng.randint(0, 60))
    sites = {(".".join(name() for _ in range(rng.randint(1, 4))), "/" + "/".join(name() for _ in range(rng.randint(0, 2)))): rng.choice(["allow", "block"]) for _ in range(100_000)}
    words = {f"w{i}": rng.choice(["allow", "block"]) for i in range(20_000)}
    urls = [f"http://{'.'.join(name() for _ in range(rng.randint(1, 5)))}/{name()}/{name()}/w{rng.randint(0, 40_000)}-w{rng.randint(0, 40_000)}" for _ in range(2000)]
    urls += [f"http://x.y.{host}{path}" for host, path in rng.sample(sorted(sites), 2000)]
    want = []
    for i, url in enumerate(urls):
        host, _, path = url[7:].partition("/")
        labels = host.split(".")
        fits = [(len(h + p), h + p, v) for h in (".".join(labels[k:]) for k in range(len(labels))) for n in range(len(path) + 2)
                for p in ["/" + path[:n]] if n <= len(path) and (v := sites.get((h, p)))]
        said = {words[w] for w in re.split("[/-]", path) if w in words}
        rule, verdict = max(fits)[1:] if fits else (None, min(said, default="allow"))
        want.append((i, rule, verdict))
    site_rules = spark.createDataFrame([(*k, v) for k, v in sites.items()], "host string, path string, verdict string")
    patterns = spark.createDataFrame([(f"[/-]{w}(-|$)", [w, "http"], v) for w, v in words.items()], "pattern string, tokens array<string>, verdict string")
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = judge_urls(pages, site_rules=site_rules, pattern_rules=patterns).select("page_id", "rule", "verdict")
    assert sorted(map(tuple, got.collect())) == want
    assert {r.verdict for r in judge_urls(pages, site_rules=(), pattern_rules=(), default="block").collect()} == {"block"}


def test_licences_equal_a_brute_force_search(spark):
    rng = random.Random(5)
    words = lambda n: [rng.choice("abcdef") for _ in range(n)]
    notices = []
    for i in range(60):
        text = words(rng.randint(2, 9))
        begin = rng.randrange(len(text) - 1)
        notices.append(Notice(f"n{i}", " ".join(text), " ".join(text[begin:begin + rng.randint(1, 3)])))
    texts = [words(rng.randint(0, 25)) for _ in range(300)]
    rarity = {w: math.log(301 / (sum(w in t for t in texts) + 0.5)) + 0.01 for w in "abcdef"}
    want = set()
    for doc, text in enumerate(texts):
        for notice in notices:
            own, key = notice.text.split(), notice.key.split()
            at = next(i for i in range(len(own)) if own[i:i + len(key)] == key)
            for i in range(len(text) - len(own) + 1):
                share = sum(rarity[a] for a, b in zip(own, text[i:]) if a == b) / sum(rarity[a] for a in own)
                if text[i + at:i + at + len(key)] == key and share >= 0.7:
                    want.add((doc, notice.label, i, round(share, 9)))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    got = [(r.doc_id, m.label, m.word, round(m.score, 9)) for r in scan_licenses(docs, (), tuple(notices)).collect() for m in r.matches]
    assert len(got) == len(set(got)) and set(got) == want


def test_licences(spark):
    notice = ("Permission is hereby granted, free of charge, to each person obtaining a copy of this software and associated "
              "documentation files")  # one word differs from the licence
    texts = ["x Under the MIT License, under the MIT license", "apache license version", "the Apache License, Version 2.0", None, "",
             notice, "cc-by-nc cc", "under the mit"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: r for r in license_digest(scan_licenses(docs)).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (9, 2, 1, 5, "mit")
    assert [got[i].base_labels for i in range(1, 8)] == ["", "apache-2", "", "", "", "cc-by-nc", ""]
    assert got[5].labels == "mit" and got[5].n_base == 0 and 0.7 < got[5].score < 1
    assert (got[3].n_words, got[3].first_word, got[3].score) == (0, None, 0)
    assert license_digest(scan_licenses(docs.limit(0))).count() == 0


def test_gnu_file_headers(spark):
    header = ("it under the terms of the GNU {} Public License as published by\n# the Free Software Foundation; {}version {} of the "
              "License, or (at your option) any later version.")
    cases = {("General", "either ", 2): "gpl-2", ("General", "", 2): "gpl-2", ("General", "either ", 3): "gpl-3",
             ("Affero General", "either ", 3): "agpl-3", ("General", "either ", 9): ""}
    docs = spark.createDataFrame([(i, header.format(*case)) for i, case in enumerate(cases)], "doc_id int, text string")
    got = {r.doc_id: (r.n_base, r.labels) for r in license_digest(scan_licenses(docs)).collect()}
    assert got == {i: (0, label) for i, label in enumerate(cases.values())}


# Invented credentials.
SECRET = "password=invented-for-this-test"


def test_hidden_secrets():
    encode = lambda data: base64.b64encode(data).decode()
    plain = SECRET.encode()
    layers = [urllib.parse.quote(SECRET, safe=""), encode(plain), encode(encode(plain).encode()), encode(gzip.compress(plain)),
              urllib.parse.quote(encode(plain) + "=", safe=""), "".join(f"\\u{ord(c):04x}" for c in SECRET)]
    for layer in layers:
        text = f"é {layer} end"
        found = hidden_secrets(text)
        assert [s.kind for s in found] == ["assign"], layer
        assert layer.startswith(text[found[0].start:found[0].end].rstrip("=")) and text[found[0].start:found[0].end]
    assert hidden_secrets("100% plain \\ text " + "word" * 20) == []


def test_escaped_name_and_value_apart():
    # Invented credentials.
    text = r'é {\u0022password\u0022: \u0022invented-for-this-test\u0022} 100%25'
    (found,) = hidden_secrets(text)
    assert text[found.start:found.end] == r'password\u0022: \u0022invented-for-this-test'
    text = "secret: token%3Ainvented-for-this-test"  # the words before take the name in the whole text
    assert [text[s.start:s.end] for s in hidden_secrets(text)] == ["token%3Ainvented-for-this-test"]


def test_wrapped_and_odd_base64():
    # Invented credentials and filler.
    filler = " ".join(f"{i * i:x}" for i in range(90))
    wrap = lambda data, width, end="\n": end.join(re.findall(f".{{1,{width}}}", base64.b64encode(data).decode()))
    inside = f"{filler} {SECRET} {filler}".encode()
    for width in (64, 76, 70):
        for shift in range(0, 60, 7):  # the secret crosses line breaks at different places
            for end in ("\n", "\r\n  "):
                text = "-----BEGIN CERTIFICATE-----\n" + wrap(b"." * shift + inside, width, end) + "\n-----END-----"
                (found,) = hidden_secrets(text)
                assert found.kind == "assign" and found.end - found.start <= 2 * width + len(end)
        packed = wrap(gzip.compress(inside), width)
        (found,) = hidden_secrets(f"é {packed}\nend")
        assert (found.start, found.kind) == (2, "assign") and found.end > 2 + 2 * width
    plain = SECRET.encode()
    for data in (b"\xef\xbb\xbf" + plain, SECRET.encode("utf-16"), SECRET.encode("utf-16-be"), b"\x01\xff " + plain, gzip.compress(b"\x00 " + plain)):
        assert [s.kind for s in hidden_secrets(base64.b64encode(data).decode())] == ["assign"], data


def test_long_runs_without_spaces():
    run = "ü" * 300_000
    assert hidden_secrets(f"100% {run}") == []
    (found,) = hidden_secrets(f"{run} password%3Dinvented-for-this-test")
    assert (found.start, found.kind) == (300_001, "assign")


def test_plain_secrets(spark):
    text = f"é {SECRET} token: short AKIAABCDEFGHIJKL {'ab12' * 8} {'a' * 31}"
    assert plain_secrets(text) == [Span(2, 2 + len(SECRET), "assign"), Span(47, 63, "access"), Span(64, 96, "hex")]
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string")
    got = {r.doc_id: r for r in secret_digest(scan_secrets(docs)).collect()}
    assert (got[1].n_assign, got[1].n_access, got[1].n_hex) == (1, 1, 1)
    assert got[2].spans == got[3].spans == ""


def _found(text):
    return {(s.kind, s.start, s.end) for s in hidden_secrets(text)}


def test_escapes_nested_without_end_take_one_step():
    secret = "password=hunter2hunter2"  # made up
    for depth in (0, 1, 2, 50_000):
        text = f"a {'%' + '25' * depth}70{secret[1:]} b"
        assert _found(text) == {("assign", 2, len(text) - 2)}, depth
    for escape in ("\\" + "u005c" * 9000 + "u0070", "\\" + "x5C" * 9000 + "x70", "%" + "5Cu0025" * 9000 + "70"):
        assert _found(f"{escape}{secret[1:]}") == {("assign", 0, len(escape) + len(secret) - 1)}
    twice = urllib.parse.quote(urllib.parse.quote("é " + secret, safe=""), safe="")
    assert {kind for kind, *_ in _found(twice)} == {"assign"}


def test_all_members_and_windows_of_compressed_parts():
    secret = b"password=hunter2hunter2"  # made up
    encode = lambda data: base64.b64encode(data).decode()
    joined = gzip.compress(b"nothing here") + gzip.compress(secret)
    far = gzip.compress(b"plain words " * 2_500_000 + secret + b" more words" * 2_000_000)  # unpacks to several windows
    inside = gzip.compress(gzip.compress(b"x") + gzip.compress(secret))
    for data in (joined, far, inside):
        text = encode(data)
        assert _found(f"a {text} b") == {("assign", 2, 2 + len(text))}
    assert _found(encode(gzip.compress(b"no secret")[:-9])) == set()


def test_plain_secrets_equal_a_brute_force_search():
    rng = random.Random(6)
    parts = ["password", "Api_Key", "apikey", "token", '"', "'", " ", ":", "=", "abcdefgh", "0123456789abcdef" * 2, "AKIA", "ABCDEF123456", "é", "\n", "_", "x"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        want = []
        for kind, pattern, group, least in (("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
                                            ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32)):
            flags = re.I | re.A if kind == "assign" else 0
            want += [Span(*m.span(), kind) for m in re.finditer(pattern, text, flags) if len(m[group]) >= least]
        assert sorted(plain_secrets(text)) == sorted(want)
