"""Rearrange texts for training a model to fill in a missing middle.

A text is cut at two drawn places into prefix, middle and suffix, never inside
a word, and written in an order that puts the middle last. One regular expression
per row, with a counted possessive group for the prefix and one for the middle,
captures all three parts in a single match; the replacement sets their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A text is a row of these units: runs of letters, and single other characters.
UNIT = "(?:[A-Za-z]+|[^A-Za-z])"
# Units are counted in blocks of this many, so that a long text needs no array of all its units.
_BLOCK = 1_024
MARKERS = ("<P>", "<S>", "<M>")


def count_units(text: Column) -> Column:
    """The number of units of a text."""
    # A block starts where the last one ended; the end of a text is not searched for one from every place.
    block = rf"\G{UNIT}{{{_BLOCK}}}+"
    rest = F.regexp_replace(text, rf"\A(?:{UNIT}{{{_BLOCK}}}+)*+", "")
    return (F.regexp_count(text, F.lit(block)).cast("bigint") * _BLOCK + F.regexp_count(rest, F.lit(UNIT))).cast("bigint")


def _drawn(key: Column, number: int) -> Column:
    """The ``number``-th 32-bit number that a row's key draws."""
    return F.conv(F.substring(key, 8 * number - 7, 8), 16, 10).cast("bigint")


def _check_markers(markers: tuple[str, str, str]) -> None:
    """Markers stay recognisable beside any text if none of their first characters recurs in them."""
    if not all(markers) or any(m[0] in other[1:] for m in markers for other in markers) or any(
            a.startswith(b) for i, a in enumerate(markers) for j, b in enumerate(markers) if i != j):
        raise ValueError(f"markers must differ, and their first characters may not recur inside them: {markers}")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1,
                   plain_percent: int = 10, suffix_first_percent: int = 20,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """All rows with ``fim``, a struct ``n, form, prefix_chars, middle_chars, output``.

    ``n`` is the number of units, ``form`` one of ``plain`` (the text as it is),
    ``psm`` (prefix, suffix, middle) and ``spm`` (suffix, prefix, middle), each
    part after its marker. The draws depend on ``seed`` and the row's id alone, so
    a rerun gives the same result. Null texts count as empty; empty texts and texts
    that hold a marker stay plain. Rows without an id all draw the same places,
    repeated rows get equal results, and a column named ``fim`` is replaced.
    """
    _check_markers(markers)
    before, after, middle = markers
    docs = docs.drop("fim")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    counted = docs.select(*(F.col(f"`{c}`") for c in docs.columns),
                          F.coalesce(F.col(text_col), F.lit("")).alias("_fim_text"), key.alias("_fim_key"))
    counted = counted.withColumn("_fim_n", count_units(F.col("_fim_text")))
    key, n, text = F.col("_fim_key"), F.col("_fim_n"), F.col("_fim_text")
    plain = (text == "") | (_drawn(key, 3) % 100 >= 100 - plain_percent)
    for marker in markers:
        plain = plain | text.contains(marker)
    first, second = _drawn(key, 1) % (n + 1), _drawn(key, 2) % (n + 1)
    formed = counted.withColumn("_fim_form", F.when(plain, "plain").when(
        _drawn(key, 4) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    pattern = F.concat(F.lit(rf"(?s)\A({UNIT}{{"), F.least(first, second).cast("string"), F.lit(rf"}}+)({UNIT}{{"),
                       F.abs(first - second).cast("string"), F.lit(r"}+)(.*)\z"))
    shown = {m: m.replace("\\", "\\\\").replace("$", "\\$") for m in markers}
    order = F.when(F.col("_fim_form") == "psm", f"{shown[before]}$1{shown[after]}$3{shown[middle]}$2").otherwise(
        f"{shown[after]}$3{shown[before]}$1{shown[middle]}$2")
    written = formed.withColumn("_fim_output", F.when(F.col("_fim_form") == "plain", text).otherwise(
        F.regexp_replace(text, pattern, order)))
    output, form = F.col("_fim_output"), F.col("_fim_form")
    at = {m: F.locate(m, output) for m in markers}
    prefix_chars = F.when(form == "psm", at[after] - at[before] - len(before)).when(
        form == "spm", at[middle] - at[before] - len(before))
    middle_chars = F.when(form != "plain", F.length(output) - at[middle] - len(middle) + 1)
    return written.select(*(F.col(f"`{c}`") for c in docs.columns), F.struct(
        n.alias("n"), form.alias("form"), prefix_chars.cast("bigint").alias("prefix_chars"),
        middle_chars.cast("bigint").alias("middle_chars"), output.alias("output")).alias("fim"))


def restore_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` was given, rebuilt from its output and form."""
    before, after, middle = markers

    def between(first: str, second: str | None) -> Column:
        start = F.locate(first, output) + len(first)
        return F.substring(output, start, F.locate(second, output) - start if second else F.length(output))

    return (F.when(form == "psm", F.concat(between(before, after), between(middle, None), between(after, middle)))
            .when(form == "spm", F.concat(between(before, middle), between(middle, None), between(after, before)))
            .otherwise(output))
