"""Column expressions shared by every job."""

from basketflow.functions.columns import (
    PRICE_TIERS,
    category_level,
    clean_price,
    event_date,
    is_event,
    money_parts,
    money_sum,
    money_total,
    parse_event_time,
    parse_price,
    parse_whole_number,
    price_tier,
    strip_nonfinite_quotes,
    unit_hash,
    weekday,
)
