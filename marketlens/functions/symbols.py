"""Pair and asset spelling.

The exchange writes bitcoin as ``XBT``; users and most APIs write ``BTC``.
Every operator that groups or filters on a pair first brings it to one
spelling with these expressions, so ``btc/usd``, ``XBT/USD`` and ``BTC/USD``
land in one group. Tokens are replaced whole: ``WBTC`` stays ``WBTC``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Asset names and tickers users type, mapped to the exchange's asset code.
ASSET_ALIASES = {
    "bitcoin": "XBT", "btc": "XBT",
    "ethereum": "ETH", "eth": "ETH",
    "solana": "SOL", "sol": "SOL",
    "cardano": "ADA", "ada": "ADA",
    "polygon": "MATIC", "matic": "MATIC",
    "polkadot": "DOT", "dot": "DOT",
    "chainlink": "LINK", "link": "LINK",
    "tether": "USDT", "usdt": "USDT",
}

# Default pairs followed when no tracked symbol is active.
DEFAULT_PAIRS = ["XBT/USD", "ETH/USD", "USDT/USD", "SOL/USD", "ADA/USD",
                 "DOT/USD", "LINK/USD"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def _swap_tokens(c: Column, old: str, new: str) -> Column:
    tokens = F.split(c, "/")
    swapped = F.transform(tokens, lambda t: F.when(t == F.lit(old), F.lit(new)).otherwise(t))
    return F.array_join(swapped, "/")


def exchange_pair(c: str | Column) -> Column:
    """Pair in exchange spelling: trimmed, upper-cased, whole ``BTC`` -> ``XBT``."""
    return _swap_tokens(F.upper(strip_blanks(c)), "BTC", "XBT")


def standard_pair(c: str | Column) -> Column:
    """Pair in standard spelling: exchange spelling, then whole ``XBT`` -> ``BTC``."""
    return _swap_tokens(exchange_pair(c), "XBT", "BTC")


def base_symbol(pair: str | Column) -> Column:
    """The part of a pair before ``/``, with ``XBT`` written ``BTC``."""
    base = F.substring_index(_col(pair), "/", 1)
    return F.when(base == "XBT", F.lit("BTC")).otherwise(base)


def asset_code(c: str | Column) -> Column:
    """Map an asset name or ticker to the exchange code; others upper-cased.

    The input is trimmed and lower-cased before the lookup.
    """
    key = F.lower(strip_blanks(c))
    mapping = F.create_map(*[F.lit(x) for kv in ASSET_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, key), F.upper(key))


def asset_code_value(asset: str) -> str:
    """Plain Python version of :func:`asset_code`, for a query parameter."""
    key = asset.strip().lower()
    return ASSET_ALIASES.get(key, key.upper())


def exchange_pair_value(pair: str) -> str:
    """Plain Python version of :func:`exchange_pair`, for a query parameter."""
    tokens = pair.strip().upper().split("/")
    return "/".join("XBT" if t == "BTC" else t for t in tokens)


def standard_pair_value(pair: str) -> str:
    tokens = exchange_pair_value(pair).split("/")
    return "/".join("BTC" if t == "XBT" else t for t in tokens)
