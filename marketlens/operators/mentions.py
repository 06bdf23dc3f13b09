"""Which assets a text names, for any number of search terms.

A term is looked up by its first word: texts are cut into words and joined
with the terms on them, so the cost follows the words that match and not the
number of terms. Only those few candidates are then searched for the whole
term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.symbols import base_symbol
from marketlens.operators.joins import broadcast_if_small

WORD = r"[\p{L}\p{Nd}]+"


def plain_case(text: Column) -> Column:
    """Lower case, each run of white space as one blank, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\s\p{Z}]+", " "))


def asset_terms(symbols: DataFrame) -> DataFrame:
    """``asset, term``: the code and the names of the assets of the active tracked symbols."""
    asset = base_symbol(F.upper(F.trim(F.substring_index("symbol", "/", 1))))
    active = symbols.where("is_active").select(asset.alias("asset"), "name")
    terms = active.select("asset", F.explode(F.array("asset", "name")).alias("term"))
    return terms.select("asset", plain_case(F.col("term")).alias("term")).where("asset IS NOT NULL AND term <> ''").distinct()


def named_assets(texts: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``texts`` (without ``text``) with each ``asset`` that they name, once.

    A text names an asset if one of its terms occurs with no letter or digit
    directly before or after it. Terms are as from :func:`asset_terms`.
    """
    # Terms of signs only have no word; every text is asked for those under the empty word.
    first = F.regexp_extract("term", WORD, 0)
    quoted = F.regexp_replace("term", r"([^\p{L}\p{Nd} ])", r"\\$1")
    pattern = F.concat(F.lit(r"(^|[^\p{L}\p{Nd}])"), quoted, F.lit(r"($|[^\p{L}\p{Nd}])"))
    index = terms.select("asset", first.alias("_word"), pattern.alias("_pattern"))
    plain = texts.withColumn(text, plain_case(F.col(text)))
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all(text, F.lit(WORD), 0)))
    found = plain.withColumn("_word", F.explode(words)).join(broadcast_if_small(index), "_word")
    return found.where(F.expr(f"{text} RLIKE _pattern")).select(*[c for c in texts.columns if c != text], "asset").distinct()
