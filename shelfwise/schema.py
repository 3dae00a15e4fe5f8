"""Column names of the catalogue stages."""

# Columns every usable market file must carry.
REQUIRED_COLUMNS = ("product_name", "model_number", "price_local")

# Data columns of a market file that the cleaned stage keeps, besides the
# market, in stage order.  Files may order them differently or lack some.
FEED_COLUMNS = (
    "product_name", "model_number", "price_local", "sale_price_local",
    "product_id", "size_label", "color", "category", "gtin", "rating",
    "review_count", "product_url", "description", "captured_at", "gender",
)

# The cleaned stage: every field as text, the market taken from the file name.
CLEANED_COLUMNS = (
    "product_name", "model_number", "price_local", "sale_price_local",
    "country_code", "product_id", "size_label", "color", "category", "gtin",
    "rating", "review_count", "product_url", "description", "captured_at",
    "gender",
)

# The processed stage's core columns; the other cleaned columns follow them.
PROCESSED_COLUMNS = (
    "product_name", "model_number", "price_local", "sale_price_local",
    "country_code", "is_on_sale", "discount_percent", "exchange_rate_to_usd",
    "price_usd", "current_price_usd", "size_label",
)

# Text of a capture time in the cleaned stage.
CAPTURE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Marker in a file name that identifies a roll-up of other markets' lines.
ROLLUP_MARKER = "global"

# Brand prefix of market file names, removed to get the market code.
MARKET_PREFIX = "Shop_"
