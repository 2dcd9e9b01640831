"""Line de-duplication by a tree of line templates, in DataFrame operations alone.

As in log parsing, tokens that hold a digit are variable fields.  A short line's
template is all of its other tokens.  A long line is cut into segments after
words with certain last letters, so that a changed, added or missing word
changes one segment only.  Each segment descends a tree of fixed depth: first by
its number of tokens, then by its leading ones; what follows them may vary.  The
leaf is the segment's template.  A long line repeats when most of its tokens lie
in segments whose templates an earlier document has.  Lines of few segments also
have four templates of their own, each of which leaves another quarter of the
line open.  Repeated lines stay in the first document and are dropped from the
others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.columns import free_names
from fleetspark.session import checkpoint_root

# Shorter lines repeat by chance.
MIN_TOKENS = 3
# In shorter lines one other word makes another statement.
OPEN_FROM = 12
# Shorter lines may have one quarter of their own.
SEGMENTS_ONLY_FROM = 30
# Where segments end: after one word in seven to twelve in European languages.
SEGMENT_ENDS = "[lrLR][.,;:!?]* "
# Common characters of Chinese and Japanese after which segments end as well.
UNSPACED_ENDS = "的了是のはを、。"
# Shorter segments are in many texts and say nothing.
MIN_SEGMENT = 4
# Leading tokens by which the tree tells segments apart.
DEPTH = 8
# The least share of a line's tokens, those in short segments aside, that repeat.
REPEATED_SHARE = 0.55
# The low bits of a template hold the number of tokens that it stands for, up to this.
_COUNT_BITS = 63
# Keys that more than one in so many rows have are dealt out to several tasks.
_COMMON, _COPIES = 1000, 64
# Scripts that put no spaces between words: each character is a token.
# Thai and Lao, Burmese, Khmer, Japanese kana, and Chinese characters.
UNSPACED = r"[฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\x{20000}-\x{3FFFF}]"


def _masked(line: Column) -> Column:
    """The line with a mark for each token that holds a digit, and single spaces between tokens.

    Characters of scripts without spaces become tokens; some get an l, which ends a segment.
    """
    # Only lines with many characters of three bytes are worth the slow search.
    unspaced = (F.octet_length(line) > F.length(line) * 1.3) & line.rlike(UNSPACED)
    letters = F.regexp_replace(F.regexp_replace(line, f"({UNSPACED})", " $1 "), f"([{UNSPACED_ENDS}])", " $1l ")
    single = F.regexp_replace(F.when(unspaced, letters).otherwise(line), r"\s+", " ")
    marked = F.regexp_replace(single, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*", "<*>")
    return F.trim(F.when(unspaced | line.rlike(r"[0-9\t\r]") | line.contains("  "), marked).otherwise(line))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _template(tokens: Column, *values: Column) -> Column:
    """A hash of ``values`` that ends with the number of tokens the template stands for."""
    return F.xxhash64(*values).bitwiseAND(~_COUNT_BITS).bitwiseOR(F.least(tokens, F.lit(_COUNT_BITS)).cast("bigint"))


def segment_templates(line: Column) -> Column:
    """The leaf of the tree that each segment of a line descends to."""
    segments = F.transform(F.split(line, SEGMENT_ENDS), lambda s: F.split(s, " "))
    return F.array_distinct(F.transform(F.filter(segments, lambda t: F.size(t) >= MIN_SEGMENT),
                                        lambda t: _template(F.size(t), F.size(t), F.slice(t, 1, DEPTH))))


def open_templates(line: Column) -> Column:
    """Templates of a whole line: its tokens but for the first, second, third or last quarter."""
    def templates(tokens: Column) -> Column:
        size = F.size(tokens)
        bounds = [F.floor(size * i / 4).cast("int") for i in range(5)]
        return F.array(*(_template(size, size, F.lit(i), F.slice(tokens, F.lit(1), bounds[i]),
                                   F.slice(tokens, bounds[i + 1] + 1, size)) for i in range(4)))

    return _with(F.split(line, " "), templates)


def _tokens_of(templates: str) -> Column:
    """The number of tokens that all of a line's segments stand for."""
    return F.aggregate(templates, F.lit(0).cast("bigint"), lambda n, s: n + s.bitwiseAND(_COUNT_BITS))


def _parsed(df: DataFrame, id_col: str, text: str) -> DataFrame:
    """One row for each line: whose it is, its place, its number of tokens and itself."""
    return (df.filter(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text"),
                    F.posexplode(F.split(text, "\n")).alias("position", "line"))
            .withColumn("line", _masked(F.col("line"))).withColumn("template", F.xxhash64("line")))


def _look_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join with a table of one row for each key, which many rows may share.

    ``number`` in the table says how many rows have the key.  There are at most
    a thousand common keys; their rows are dealt out to several tasks.
    """
    total = table.agg(F.sum("number")).first()[0] or 0
    is_common = F.col("number") * _COMMON > total
    copies = F.when(is_common, F.sequence(F.lit(0), F.lit(_COPIES - 1))).otherwise(F.array(F.lit(0)))
    common = table.filter(is_common).select(key, F.lit(_COPIES).alias("copies"))
    dealt = (rows.join(F.broadcast(common), key, "left")
             .withColumn("copy", F.pmod(F.monotonically_increasing_id(), F.coalesce("copies", F.lit(1))).cast("int")))
    return (dealt.drop("copies").join(table.withColumn("copy", F.explode(copies)).drop("number"), [key, "copy"])
            .drop("copy"))


def _found_before(lines: DataFrame) -> DataFrame:
    """(template, repeated, before): tokens of long lines that earlier documents have, and the first such document."""
    parts = lines.select("template", "first", F.explode(F.concat("segments", "open")).alias("part"))
    known = (parts.groupBy("part").agg(F.min("first").alias("before"), F.count("*").alias("number"))
             .filter("number > 1").checkpoint())
    return (_look_up(parts, known, "part").filter("first > before").groupBy("template")
            .agg(F.sum(F.col("part").bitwiseAND(_COUNT_BITS)).alias("repeated"), F.min("before").alias("before")))


def repeated_lines(df: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, text, position) of every line that a document with a smaller id has too.

    ``text`` is the hash of the text that the line stands in.
    """
    checkpoint_root(df.sparkSession)
    parsed = _parsed(df, id_col, text)
    size, line, none = F.size(F.split("line", " ")), F.col("line"), F.array().cast("array<bigint>")
    lines = (parsed.withColumn("size", size).filter(F.col("size") >= MIN_TOKENS)
             .select("id", "template", F.when(F.col("size") >= OPEN_FROM, segment_templates(line)).otherwise(none).alias("segments"),
                     F.when(F.col("size").between(OPEN_FROM, SEGMENTS_ONLY_FROM - 1), open_templates(line)).otherwise(none).alias("open"))
             .groupBy("template").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("number"),
                                      F.any_value("segments").alias("segments"), F.any_value("open").alias("open"))
             .checkpoint())
    similar = F.col("repeated") >= _tokens_of("segments") * REPEATED_SHARE
    kept = (lines.join(_found_before(lines), "template", "left")
            .select("template", F.when(similar, F.col("before")).otherwise(F.col("first")).alias("kept_in"), "last", "number")
            .filter("kept_in < last").drop("last").checkpoint())
    return (_look_up(parsed.drop("line"), kept, "template").filter("id > kept_in")
            .select("id", "text", "position").distinct())


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text: str = "text",
                        out: str = "dropped_lines") -> DataFrame:
    """Take lines out of a text that an earlier document has too; add how many went.

    Other lines keep their order and wording.  Lines repeated within one
    document stay, as do lines under three tokens.  Rows that repeat an id
    count as one document; rows without an id and NULL texts stay as they are.
    A text may end up empty.  A column already named ``out`` is replaced.
    """
    whose, where, gone, parts = free_names(df, "line_owner", "line_text", "line_positions", "line_texts")
    repeats = (repeated_lines(df, id_col, text).groupBy(F.col("id").alias(whose), F.col("text").alias(where))
               .agg(F.collect_list("position").alias(gone)))
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(gone)),
                       lambda i: F.get(F.col(parts), i))
    joined = df.join(repeats, (F.col(id_col) == F.col(whose)) & (F.xxhash64(text) == F.col(where)), "left")
    return (joined.withColumn(parts, F.when(F.col(gone).isNotNull(), F.split(text, "\n")))
            .withColumns({text: F.when(F.col(gone).isNull(), F.col(text)).otherwise(F.array_join(left, "\n")),
                          out: F.coalesce(F.size(gone), F.lit(0))})
            .drop(whose, where, gone, parts))
