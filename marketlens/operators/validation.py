"""Row validation against a stored table's required fields and length limits.

Instead of failing a whole batch on one bad row, rows are split into those
that pass and rejects that carry every failed rule's reason, in rule order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A rule is (reason text, column, limit): a NULL check when the limit is None,
# otherwise a maximum length in characters.
# Required fields and length limits of the stored article table.
ARTICLE_RULES = [
    ("article_id null", "article_id", None),
    ("title null", "title", None),
    ("url null", "url", None),
    ("article_id too long", "article_id", 255),
    ("website too long", "website", 100),
    ("sentiment_label too long", "sentiment_label", 20),
]
# Limits of the ticker, trade and alert tables.
TICKER_RULES = [("pair null", "pair", None), ("pair too long", "pair", 20),
                ("last null", "last", None), ("timestamp null", "timestamp", None)]
TRADE_RULES = [("pair null", "pair", None), ("price null", "price", None),
               ("volume null", "volume", None), ("timestamp null", "timestamp", None),
               ("side null", "side", None), ("pair too long", "pair", 20), ("side too long", "side", 1)]
ALERT_RULES = [("pair null", "pair", None), ("last_price null", "last_price", None),
               ("change_percent null", "change_percent", None), ("threshold null", "threshold", None),
               ("timestamp null", "timestamp", None), ("pair too long", "pair", 20)]


# Required (!) and bounded columns of the stored tables, with the most characters allowed.
STORED_COLUMNS = {
    "ticks": "timestamp! pair!20 last!",
    "trades": "timestamp! pair!20 price! volume! side!1",
    "articles": "timestamp! article_id!255 title! url! website:100 sentiment_label:20",
    "alerts": "timestamp! pair!20 last_price! change_percent! threshold! alert_type!20",
    "sentiment_points": "timestamp! crypto_symbol!50 sentiment_score! sentiment_label!20 source!100",
    "forecasts": "timestamp! crypto_symbol!50 predicted_price! model_name!50",
}


def stored_rules(table: str) -> list[tuple[str, str, int | None]]:
    """The rules of a stored table, one per required column and one per length limit."""
    rules = []
    for column in STORED_COLUMNS[table].split():
        name, limit = column.replace("!", ":").split(":")
        rules += [(f"{name} null", name, None)] * ("!" in column)
        rules += [(f"{name} too long", name, int(limit))] if limit else []
    return rules


def failure(spec) -> tuple[str, Column]:
    reason, col, limit = spec
    if limit is None:
        return reason, F.col(col).isNull()
    return reason, F.coalesce(F.char_length(col) > limit, F.lit(False))


def reasons(rules) -> Column:
    """The reasons of all failed rules, in rule order (empty when the row passes)."""
    checks = [F.when(cond, F.lit(reason)) for reason, cond in map(failure, rules)]
    return F.filter(F.array(*checks), lambda r: r.isNotNull())


def validate(df: DataFrame, rules) -> tuple[DataFrame, DataFrame]:
    """Split rows into (passing rows, rejects with a ``reasons`` array)."""
    checked = df.withColumn("reasons", reasons(rules))
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    rejects = checked.where(F.size("reasons") > 0)
    return valid, rejects


def write_validated(df: DataFrame, rules, valid_path: str, reject_path: str,
                    mode: str = "append") -> None:
    """Write passing rows and rejects (with reasons) as two outputs; each reads the input once, nothing is cached."""
    valid, rejects = validate(df, rules)
    valid.write.mode(mode).parquet(valid_path)
    rejects.write.mode(mode).parquet(reject_path)
