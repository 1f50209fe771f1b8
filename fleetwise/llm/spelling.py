"""Words grouped with their spelling variants, by permuterm rotations.

Two words are *near* if one edit turns one into the other: a character inserted, deleted
or replaced. Every word is marked with an end sign and turned in all ways::

    colour$   olour$c   lour$co   our$col   ur$colo   r$colou   $colour

Words that differ in one character begin alike in the rotation that ends with it. A word
that lacks the character is such a beginning as a whole. So each rotation is listed whole
and, as a *range*, without its last character; sorted, near words lie side by side, and one
scan of each group finds them. A group holds one word for each character that can stand at
the edited place, so its size is bounded by the alphabet and not by the data.

Each pair is found once: two words differ at one place, and of a run of equal characters
only the first counts as inserted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.frames import checkpointed
from fleetwise.llm.words import ODD, Powers, mix

END = "$"
LONG = 200  # letters, from which rotations are hashed
POWERS = Powers(ODD)
LETTERS = "[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH, MIN_COUNT, TIMES = 7, 2, 10


def runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, word): each run of at least ``min_length`` letters in the texts, A-Z turned
    into a-z. Null texts have none."""
    found = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(found).alias("word"))
    return words.withColumn("word", F.translate("word", CAPITALS, SMALL))


def counted(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of the distinct words that are long and frequent enough."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def near_in_groups(groups: DataFrame) -> DataFrame:
    """(word, near) of ``groups`` (last, members): each member with an array of those near
    it. ``last`` is the character before the edited place."""

    def near(x, y):
        replaced = (x["edited"] != "") & (y["edited"] != "") & (x["edited"] != y["edited"])
        inserted = ((x["edited"] == "") != (y["edited"] == "")) & (F.concat(x["edited"], y["edited"]) != F.col("last"))
        return replaced | inserted

    each = F.transform(
        "members", lambda x: F.struct(x["word"].alias("word"), F.filter("members", lambda y: near(x, y)).alias("near"))
    )
    return groups.where(F.size("members") > 1).select(F.explode(each).alias("m")).select("m.*").where(F.size("near") > 0)


def near_by_rotation(words: DataFrame) -> DataFrame:
    """``near_in_groups`` of ``words`` (word, n), grouped by their sorted rotations."""
    marked = F.concat("word", F.lit(END))
    turn = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    rotation = F.concat(F.expr("substring(marked, at + 1)"), F.expr("substring(marked, 1, at)"))
    turned = words.select("n", marked.alias("marked"), turn).select("n", rotation.alias("rotation"))
    whole = F.struct(F.col("rotation").alias("key"), F.lit("").alias("edited"))
    cut = F.struct(F.expr("left(rotation, length(rotation) - 1)").alias("key"), F.right("rotation", F.lit(1)).alias("edited"))
    # the rotation that ends with the end sign has no range: the end isn't edited
    listed = F.when(F.col("cut.edited") == END, F.array("whole")).otherwise(F.array("whole", "cut"))
    keys = turned.select("n", whole.alias("whole"), cut.alias("cut")).select("n", F.explode(listed).alias("k"))
    groups = (
        keys.groupBy("k.key")
        .agg(F.collect_list(F.struct((-F.col("n")).alias("rank"), F.col("k.edited").alias("edited"))).alias("found"))
        .where(F.size("found") > 1)
    )
    before, after = F.substring_index("key", END, -1), F.substring_index("key", END, 1)
    members = F.transform(
        "found", lambda m: F.struct(m["rank"].alias("rank"), F.concat(before, m["edited"], after).alias("word"), m["edited"].alias("edited"))
    )
    return near_in_groups(groups.select(F.right("key", F.lit(1)).alias("last"), members.alias("members")))


def hashed_turns(word: str) -> pd.DataFrame:
    """The rotations of a long word and their ranges, as hashes of the parts before and
    after the place where it is turned."""
    letters = np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    up, down = POWERS(len(letters) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(letters) * up[:-1])])
    after = (sums[-1] - sums) * down  # the same wherever the part begins
    characters = np.array([*word], dtype=object)
    before = np.concatenate([[END], characters])
    whole = pd.DataFrame({"before": sums, "after": after, "size": len(word), "last": before, "edited": ""})
    cut = pd.DataFrame(
        {"before": sums[:-1], "after": after[1:], "size": len(word) - 1, "last": before[:-1], "edited": characters}
    )
    return pd.concat([whole, cut]).astype({"before": np.int64, "after": np.int64})


def near_by_hash(words: DataFrame) -> DataFrame:
    """``near_by_rotation`` for long words: their rotations, whose text grows with the square
    of the length, are hashed. Texts are joined to the few words that have near ones."""
    turns = "word string, rank long, before long, after long, size int, last string, edited string"

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for word, name, n in zip(frame["word"], frame["name"], frame["n"], strict=True):
                yield hashed_turns(word).assign(word=name, rank=-n)[[c.split()[0] for c in turns.split(", ")]]

    named = words.select("word", F.sha2("word", 256).alias("name"), "n")
    groups = named.mapInPandas(run, turns).groupBy("before", "after", "size", "last").agg(
        F.collect_list(F.struct("rank", "word", "edited")).alias("members")
    )
    pairs = near_in_groups(groups).select(F.col("word").alias("name"), F.explode("near").alias("other"))
    texts = named.select("name", "word")
    others = texts.select(F.col("name").alias("other_name"), F.col("word").alias("text"))
    near = F.array(F.struct(F.col("other.rank").alias("rank"), F.col("text").alias("word"), F.col("other.edited").alias("edited")))
    return pairs.join(others, F.col("other.word") == F.col("other_name")).join(texts, "name").select("word", near.alias("near"))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, nearest) for each of the distinct ``words`` (word, n; without the end
    sign) that has a near word: how many it has, and as ``nearest`` the word and n of the
    most frequent one, of equal ones the first in the order of code points."""
    # a word one letter longer than the bound may be near one of just that length
    short, long = F.length("word") <= LONG, F.length("word") >= LONG
    by_hash = near_by_hash(words.where(long))
    both_at_bound = (F.length("word") == LONG) & (F.length(F.col("near")[0]["word"]) == LONG)
    found = near_by_rotation(words.where(short)).unionByName(by_hash.where(~both_at_bound))
    return (
        found.select("word", F.size("near").alias("n_near"), F.array_min("near").alias("best"))
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
        .select("word", "n_near", F.struct(F.col("best.word"), (-F.col("best.rank")).alias("n")).alias("nearest"))
    )


def variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Each of the distinct ``words`` (word, n) with the form that it is a variant of.

    ``form`` is its most frequent near word if that has at least ``times`` its n, else null;
    form_n is that word's n. ``root`` is where following the forms ends, the word itself
    without one. n_near counts the near words. Empty and null words are left out."""
    words = checkpointed(words.where("word != ''").select("word", "n"))
    nearest = F.when(F.col("nearest.n") >= times * F.col("n"), F.col("nearest"))
    found = checkpointed(
        words.join(near_words(words), "word", "left").select(
            "word", nearest["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            nearest["n"].alias("form_n"),
        )
    )
    # n grows ``times``-fold with each step, so paths are short; each round doubles them
    most, steps = found.agg(F.max("n")).first()[0] or 0, 1
    paths = found.where("form is not null").select("word", F.col("form").alias("root"))
    while times**steps <= most:
        further = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = checkpointed(paths.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
        steps *= 2
    roots = found.join(paths, "word", "left")
    return roots.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
