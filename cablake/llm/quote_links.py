"""Quotation linking: rebuild conversations from messages that quote each other.

Lines that begin with `>` are quoted, once for each mark.  Lines of one level
in a row form a passage.  A quoted passage is looked up by hashes of its
normalised words among what earlier messages wrote themselves: first together
with the passage that it quotes in turn, then alone, and each time as a whole
or, if it was trimmed, line by line.  The message answers the one it quotes at
greatest length; deeper quotes count where the direct ones lead nowhere.
Answers lead back to the first message of a conversation, and each message
keeps only its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cablake.llm.text import join_grouped
from cablake.session import checkpoint_root

_MARKS = r"^([ \t]*>)+"
# The end of a line such as "On Monday Ann wrote:" in common languages, and the beginning of one with a date.
_WROTE = r"(?i)(^|\s)((wrote|writes|a écrit|escribió|escreveu|ha scritto)|(schrieb|schreef)(\s.*)?)\s*:\s*$"
_DATED = r"^\s*(On|Am|Le|El|Em|Il|Op)\s.*\d"


def _words(text: Column) -> Column:
    """The text in lower case with single spaces, for comparisons."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _introduces(i: Column) -> Column:
    """Whether line `i` of `lines` only says who wrote the quote below it; such a line may be wrapped into two."""
    line = lambda at: F.get("lines", at)["line"]
    level = lambda at: F.coalesce(F.get("lines", at)["level"], F.lit(0))
    quote_after = lambda at: (level(at + 1) > level(at)) | ((F.trim(line(at + 1)) == "") & (level(at + 2) > level(at)))
    wrapped = (level(i) == level(i + 1)) & quote_after(i + 1) & line(i + 1).rlike(_WROTE) & line(i).rlike(_DATED) & ~line(i + 1).rlike(_DATED)
    return F.coalesce((quote_after(i) & line(i).rlike(_WROTE)) | wrapped, F.lit(False))


def parse_messages(messages: DataFrame) -> DataFrame:
    """(id, own, passages) of each message (id, text), in one pass over its text.

    `own` is what the message says itself.  Each passage has its place, its
    level (the number of quote marks, 0 being the message's own words), its
    length, and `units`: hash and size of the normalised words of the whole
    passage, then of each of its lines.  `nested` is a hash of the words that
    the passage quotes: those of a deeper level next to it, after it if there
    are such, else before it.
    """
    lines = messages.select("id", F.split(F.coalesce("text", F.lit("")), "\r?\n", -1).alias("lines"))
    level = lambda x: F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), "[^>]", ""))
    marked = lines.select("id", F.transform("lines", lambda x: F.struct(level(x).alias("level"), F.regexp_replace(x, _MARKS + "[ \t]?", "").alias("line"))).alias("lines"))
    marked = marked.select("id", F.filter("lines", lambda x, i: ~_introduces(i)).alias("lines"))
    begins = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: (i == 0) | (F.get("lines", i)["level"] != F.get("lines", i - 1)["level"]))
    own = F.array_join(F.filter("lines", lambda x: x["level"] == 0)["line"], "\n")
    cut = marked.select("id", "lines", F.regexp_replace(own, r"^\s+|\s+$", "").alias("own"), begins.alias("begins"))

    def passage(begin: Column, i: Column) -> Column:
        inside = F.slice("lines", begin + 1, F.coalesce(F.get("begins", i + 1), F.size("lines")) - begin)["line"]
        return F.struct(F.get("lines", begin)["level"].alias("level"), F.filter(F.transform(inside, _words), lambda x: x != "").alias("lines"))

    split = cut.select("id", "own", F.transform("begins", passage).alias("found"))
    unit = lambda words: F.struct(F.length(words).alias("size"), F.xxhash64(words).alias("plain"))
    hashed = lambda x: F.struct(x["level"].alias("level"), F.concat(F.array(unit(F.array_join(x["lines"], " "))), F.transform(x["lines"], unit)).alias("units"))
    split = split.select("id", "own", F.transform("found", hashed).alias("found"))

    def whole(x: Column, i: Column) -> Column:
        near = [F.get("found", i + 1), F.get("found", i - 1)]
        nested = F.coalesce(*[F.when((y["level"] > x["level"]) & (y["units"][0]["size"] > 0), y["units"][0]["plain"]) for y in near])
        return F.struct(i.alias("place"), x["level"].alias("level"), x["units"][0]["size"].alias("length"), nested.alias("nested"), x["units"].alias("units"))

    return split.select("id", "own", F.transform("found", whole).alias("passages"))


def _keys(parsed: DataFrame) -> DataFrame:
    """(id, place, level, length, whole, size, context, key) for each passage, and for each line of one with several.

    `length` is the passage's and `size` that of what the key stands for.  What
    has a nested quote has a second key together with it (`context`).
    """
    found = parsed.where("id is not null").select("id", F.inline("passages")).where("length > 0")
    passage = ["id", "place", "level", "length"]
    # A passage of one line has that line as its second unit.
    units = found.select(*passage, "nested", F.size("units").alias("n"), F.posexplode("units").alias("at", "x")).where("at = 0 or n > 2")
    units = units.select(*passage, "nested", (F.col("at") == 0).alias("whole"), "x.*")
    key = lambda context, value: F.struct(F.lit(context).alias("context"), value.alias("key"))
    alone, together = key(False, F.col("plain")), key(True, F.xxhash64("plain", "nested"))
    keys = F.when(F.col("nested").isNull(), F.array(alone)).otherwise(F.array(alone, together))
    return units.select(*passage, "whole", "size", F.inline(keys))


def answered_messages(parsed: DataFrame) -> DataFrame:
    """(id, parent) for each message of `parse_messages` that quotes an earlier one; ids grow with time.

    Where several messages wrote the same words under the same quote, the
    earliest counts as their source, so that words that many share lead to one
    link each.  Lines are a trimmed passage's source only if they make up half
    of it, so that a common greeting links nothing.
    """
    keys = _keys(parsed)
    source = keys.where("level = 0").groupBy("key").agg(F.min(F.when(F.col("whole"), F.col("id"))).alias("passage_by"), F.min("id").alias("line_by"))
    quoted = join_grouped(keys.where("level > 0"), source, "key").where("line_by < id")
    whole = F.col("whole") & F.coalesce(F.col("passage_by") < F.col("id"), F.lit(False))
    # 0 to 3: whole or lines with the nested quote, then whole or lines without.
    rank = F.when(F.col("context"), 0).otherwise(2) + F.when(whole, 0).otherwise(1)
    quoted = quoted.select("id", "level", "place", "length", "size", rank.alias("rank"), F.when(whole, F.col("passage_by")).otherwise(F.col("line_by")).alias("parent"))
    # All further groups are parts of one message, and stay where its id puts them.
    found = quoted.repartition("id").groupBy("id", "level", "place", "length", "rank", "parent").agg(F.sum("size").alias("size")).where("2 * size >= length")
    best = found.groupBy("id", "level", "place").agg(F.min(F.struct("rank", (-F.col("size")).alias("less"), "parent")).alias("x"))
    sizes = best.groupBy("id", "level", F.col("x.parent").alias("parent")).agg(F.sum("x.less").alias("less"))
    return sizes.groupBy("id").agg(F.min_by("parent", F.struct("level", "less", "parent")).alias("parent"))


def conversation_starts(answers: DataFrame) -> DataFrame:
    """(id, parent, start, depth) for each answer: its conversation's first message, and the steps to it.

    Each round doubles the steps that a message looks back.  Messages that
    have reached the first one take no part in later rounds, so that a few long
    conversations do not add rounds for all others.
    """
    checkpoint_root(answers.sparkSession)
    now = answers.select("id", "parent", F.col("parent").alias("start"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("done")).checkpoint()
    while True:
        ahead = now.select(F.col("id").alias("start"), F.col("start").alias("next"), F.col("depth").alias("more"), F.col("done").alias("reached"))
        moved = now.where("not done").join(ahead, "start", "left").select(
            "id",
            "parent",
            F.coalesce("next", "start").alias("start"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("reached", F.lit(True)).alias("done"),
        )
        now = now.where("done").unionByName(moved).checkpoint()
        if now.where("not done").isEmpty():
            return now.drop("done")


def link_quotations(messages: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(conversation_id, depth, message_id, parent_id, text) of every message, in the order of replies.

    `conversation_id` is the id of the conversation's first message and `depth`
    the number of answers from there.  `text` has the message's own words
    without quotes and the lines that introduce them, "" for a null text.  A
    message without an id is returned as a conversation by itself, with null
    ids.  Rows that repeat an id are all returned with that id's links; an
    empty table gives an empty one.
    """
    checkpoint_root(messages.sparkSession)
    # Stored, so that every message is parsed once.
    parsed = parse_messages(messages.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))).checkpoint()
    links = conversation_starts(answered_messages(parsed))
    return (
        parsed.select("id", F.col("own").alias("text"))
        .join(links, "id", "left")
        .select(F.coalesce("start", "id").alias("conversation_id"), F.coalesce("depth", F.lit(0).cast("long")).alias("depth"), F.col("id").alias("message_id"), F.col("parent").alias("parent_id"), "text")
        .orderBy("conversation_id", "depth", "message_id")
    )
