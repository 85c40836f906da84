"""Line formats worked out from the lines of a file alone.

Lines are split into fields: words, quoted text and bracketed text, each perhaps with a `name=` before
it. The most frequent sequence of fields in a file is its layout. What a field holds is told by its
values over all lines of that layout, and the format names the fields up to the last one needed, so
that text after them may vary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NAME = r"[A-Za-z_][A-Za-z0-9_.-]*="
_FIELD = (
    rf'(?s)(?:{_NAME})?"[^"\\]*+(?:\\.[^"\\]*+)*+"(?=\s|\z)|(?:{_NAME})?\[[^\]]*+\](?=\s|\z)|\S++'
)
# Fields of a layout that are looked at
_MOST_FIELDS = 40
_ADDRESS = r"^(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9A-Fa-f]*:[0-9A-Fa-f]*:[0-9A-Fa-f:.]*)$"
# What a field must look like, in which share of the lines at least, and in which form it stands
ROLES = {
    "timestamp": ("bracket", r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}", 0.9),
    "request_line": ("quote", r"^[A-Za-z]+ \S+(?: HTTP/[0-9.]+)?$", 0.5),
    "status_code": ("word", r"^(?:[1-5][0-9]{2}|0)$", 0.9),
    "remote_host": ("word", _ADDRESS, 0.5),
}
_FORMS = {"word": r"\S+", "quote": r'(?:[^"\\]|\\.)*', "bracket": r"[^\]]*"}
_AROUND = {"word": ("", ""), "quote": ('"', '"'), "bracket": (r"\[", r"\]")}


def _fields(line: Column) -> Column:
    """Fields of a line as (name, form, value).

    Each step works on the results of the one before: Spark evaluates an expression anew wherever
    a lambda uses it, and one lambda would search each field for its name over a dozen times.
    """
    texts = F.slice(F.regexp_extract_all(line, F.lit(_FIELD), F.lit(0)), 1, _MOST_FIELDS)

    def named(text: Column) -> Column:
        name = F.when(text.contains("="), F.regexp_extract(text, f"^({_NAME})", 1)).otherwise("")
        return F.struct(name.alias("name"), text.alias("text"))

    def valued(f: Column) -> Column:
        value = F.substring(f["text"], F.length(f["name"]) + 1, F.length(f["text"]))
        return F.struct(f["name"].alias("name"), value.alias("value"))

    def formed(f: Column) -> Column:
        value = f["value"]
        quoted = value.startswith('"') & value.endswith('"') & (F.length(value) > 1)
        bracketed = value.startswith("[") & value.endswith("]")
        form = F.when(quoted, "quote").when(bracketed, "bracket").otherwise("word")
        return F.struct(f["name"].alias("name"), form.alias("form"), value.alias("value"))

    def bare(f: Column) -> Column:
        inner = F.when(f["form"] == "word", f["value"]).otherwise(F.substring(f["value"], F.lit(2), F.length(f["value"]) - 2))
        return F.struct(f["name"].alias("name"), f["form"].alias("form"), inner.alias("value"))

    for step in (named, valued, formed, bare):
        texts = F.transform(texts, step)
    return texts


def propose_formats(lines: DataFrame) -> DataFrame:
    """(source_file, proposed_format) for the files in `lines` (source_file, value) whose layout has a
    time, a request, a status and a client address. The format is a regular expression with named groups."""
    # for fields that may be null, or a plain explode, Spark would split every line once more to filter them
    fields = lines.select("source_file", _fields(F.coalesce("value", F.lit(""))).alias("fields"))
    layout = F.transform("fields", lambda f: F.struct(f["name"], f["form"]))
    fields = fields.withColumn("layout", layout)
    counts = fields.groupBy("source_file", "layout").agg(F.count("*").alias("n"))
    usual = counts.groupBy("source_file").agg(F.max(F.struct("n", "layout")).alias("most"))
    usual = usual.select("source_file", F.col("most.layout").alias("layout"))
    cells = fields.join(usual, ["source_file", "layout"]).select("source_file", F.posexplode_outer("fields").alias("place", "field"))
    fits = [
        F.avg(((F.col("field.form") == form) & F.col("field.value").rlike(pattern)).cast("int")).alias(role)
        for role, (form, pattern, _) in ROLES.items()
    ]
    places = cells.groupBy("source_file", "place", "field.name", "field.form").agg(*fits)

    # the best fitting field takes the role, the first one on ties
    whole = Window.partitionBy("source_file")
    best = {role: F.max(F.struct(F.col(role), -F.col("place"))).over(whole) for role in ROLES}
    for role, (_, _, least) in ROLES.items():
        places = places.withColumn(f"{role}_at", F.when(best[role][role] >= least, -best[role]["col2"]))
    chosen = [F.col(f"{role}_at") for role in ROLES]
    complete = places.where(~F.greatest(*[c.isNull() for c in chosen])).where(F.col("place") <= F.greatest(*chosen))
    group = F.lit("")
    for role in ROLES:
        group = F.when(F.col(f"{role}_at") == F.col("place"), F.lit(f"?P<{role}>")).otherwise(group)

    def by_form(texts: dict[str, str]) -> Column:
        return F.when(F.col("form") == "quote", texts["quote"]).when(F.col("form") == "bracket", texts["bracket"]).otherwise(texts["word"])

    inner = by_form(_FORMS)
    named = F.when(group == "", inner).otherwise(F.concat(F.lit("("), group, inner, F.lit(")")))
    before, after = (by_form({form: around[side] for form, around in _AROUND.items()}) for side in (0, 1))
    piece = F.concat(F.regexp_replace("name", r"\.", r"\\."), before, named, after)
    pieces = complete.groupBy("source_file").agg(F.array_sort(F.collect_list(F.struct("place", piece.alias("piece")))).alias("pieces"))
    return pieces.select("source_file", F.array_join("pieces.piece", r"\s+").alias("proposed_format"))
