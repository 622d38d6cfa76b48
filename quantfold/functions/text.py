"""String column expressions for documents, questions and stored answers.

All are JVM built-ins (regular expressions, JSON and variant functions), so text
processing stays inside whole-stage codegen and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the keyword tokeniser besides ASCII letters, digits, underscore and
# whitespace: dollar, percent, full stop and hyphen.
TOKEN_DROP_PATTERN = r"[^A-Za-z0-9_\s$%.\-]"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    c = col(c)
    return F.when(F.trim(c) != "", c)


def tokenize(text) -> Column:
    """Replace non-kept characters by spaces, lower-case, split on whitespace, drop empties.

    Accented letters are not ASCII letters, so they split words; a trailing full stop
    stays on its token.
    """
    cleaned = F.lower(F.regexp_replace(F.coalesce(col(text), F.lit("")), TOKEN_DROP_PATTERN, " "))
    return F.filter(F.split(cleaned, r"\s+"), lambda t: t != "")


def iso_timestamp(ts) -> Column:
    """Timestamp as ISO text: seconds precision, plus six fraction digits when non-zero."""
    ts = col(ts)
    micros = F.unix_micros(ts.cast("timestamp")) % 1000000
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.when(micros == 0, whole).otherwise(frac)


def capital_runs(text, min_len: int = 2, max_len: int = 5, stop: list[str] | None = None) -> Column:
    """Maximal runs of ASCII capitals of ``min_len`` to ``max_len`` letters, distinct in
    first-seen order, minus ``stop``. Runs longer than ``max_len`` give nothing."""
    runs = F.regexp_extract_all(F.coalesce(col(text), F.lit("")), F.lit("[A-Z]+"), 0)
    kept = F.filter(runs, lambda r: (F.length(r) >= min_len) & (F.length(r) <= max_len))
    if stop:
        stop_arr = F.array(*[F.lit(s) for s in stop])
        kept = F.filter(kept, lambda r: ~F.array_contains(stop_arr, r))
    return F.array_distinct(kept)


def cited_sources(response, n_sources) -> Column:
    """Distinct source numbers i in [1, n] cited as 'Source i' (whole words, any case)."""
    found = F.regexp_extract_all(F.coalesce(col(response), F.lit("")), F.lit(r"(?i)\bsource\s+(\d+)\b"), 1)
    nums = F.transform(found, lambda s: s.try_cast("int"))
    n = col(n_sources)
    inside = F.filter(nums, lambda i: i.isNotNull() & (i >= 1) & (i <= n))
    return F.array_sort(F.array_distinct(inside))


def keyword_category(text, rules: list[tuple[str, list[str]]], default: str = "general") -> Column:
    """First category (in rule order) with a lower-case substring hit in ``text``."""
    low = F.lower(F.coalesce(col(text), F.lit("")))
    out = F.lit(default)
    for name, words in reversed(rules):
        hit = F.lit(False)
        for w in words:
            hit = hit | low.contains(w.lower())
        out = F.when(hit, F.lit(name)).otherwise(out)
    return out
