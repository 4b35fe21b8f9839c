"""Group spelling variants: words one inserted, deleted or replaced letter apart.

The words form two tries, one read forwards and one backwards, whose nodes are
numbered. A word cut at any position is then a pair of integers: the node of what
stands before the cut and the node of what stands after it. Words that differ in
one letter have a pair in common once that letter is skipped; a word that lacks a
letter has the same pair with nothing skipped. So equal pairs give exactly the
words one letter apart, and no two words are ever compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signlake.llm.common import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Nodes of up to this depth are numbered by their letters, deeper ones in the task that holds all words below them.
SHALLOW = 4


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Columns word and n: the runs of Latin letters, with A-Z in lower case, and how often each occurs."""
    runs = docs.select(F.regexp_extract_all(F.translate(text_col, ascii_uppercase, ascii_lowercase), F.lit(LETTERS), F.lit(0)).alias("runs"))
    # A plain explode would first filter out rows without words, and so search each text twice.
    words = runs.select(F.explode_outer("runs").alias("word")).where(F.length("word") >= min_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def trie_nodes(words: DataFrame, path: Column, name: str) -> DataFrame:
    """Add the column ``name``: the numbers of the trie nodes that each word passes, from the root on.

    Two words have the same number at a depth exactly if their paths agree up to
    there. ``path`` is the word as it is read, of more than SHALLOW letters. All
    words that share a deep node come to one task in order, so that a node lasts
    until the common prefix gets shorter."""
    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        free, before, nodes = (TaskContext.get().partitionId() + 1) << 40, "", []
        for batch in batches:
            rows = []
            for path in batch["path"]:
                shared = len(commonprefix((before, path)))
                if shared <= SHALLOW:
                    shallow = [0]
                    for letter in path[:SHALLOW]:
                        shallow.append(256 * shallow[-1] - ord(letter))
                    nodes, shared = shallow, SHALLOW
                new = len(path) - shared
                nodes = nodes[:shared + 1] + list(range(free, free + new))
                free, before = free + new, path
                rows.append(nodes)
            yield pd.DataFrame({"word": batch["word"], name: rows})

    rows = words.select("word", path.alias("path"))
    ordered = rows.repartition(F.substring("path", 1, SHALLOW + 1)).sortWithinPartitions("path")
    return ordered.mapInPandas(number, f"word string, {name} array<long>")


def neighbours(words: DataFrame) -> DataFrame:
    """For every word with others one letter apart: how many (n_near), and the most
    frequent of them (near_n, near; of several the first in code-point order)."""
    nodes = stored(words.join(trie_nodes(words, F.col("word"), "heads"), "word")
                   .join(trie_nodes(words, F.reverse("word"), "tails"), "word"), "trie-nodes")
    length = F.length("word")
    tail = lambda cut: F.get("tails", length - cut)
    # Skipping any letter of a row of equal ones leaves the same word, so only the first counts as left out.
    first = lambda i: F.coalesce(F.substring("word", i + 1, F.lit(1)) != F.substring("word", i, F.lit(1)), F.lit(True)) | (i == 0)
    pair = lambda head, tail, skips, drops: F.struct(head.alias("head"), tail.alias("tail"), skips.alias("skips"), drops.alias("drops"))
    skipped = F.transform(F.sequence(F.lit(0), length - 1), lambda i: pair(F.get("heads", i), tail(i + 1), F.lit(True), first(i)))
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: pair(F.get("heads", i), tail(i), F.lit(False), F.lit(False)))
    pairs = nodes.select("word", "n", F.concat(skipped, whole).alias("pairs")).select("word", "n", F.inline("pairs"))

    # A pair belongs to at most one word with nothing skipped and one word for each letter of the alphabet.
    # Most belong to one word only, so lists begun before the shuffle would fill the tasks' memory and combine next to nothing.
    met = pairs.select("head", "tail", F.struct("word", "n", "skips", "drops").alias("one")).select(
        "one", F.collect_list("one").over(Window.partitionBy("head", "tail")).alias("met")).where(F.size("met") > 1)
    one_apart = lambda a, b: (a["word"] != b["word"]) & ((a["skips"] & b["skips"]) | (a["drops"] & ~b["skips"]) | (b["drops"] & ~a["skips"]))
    near = met.select(F.col("one.word").alias("word"), F.filter("met", lambda other: one_apart(F.col("one"), other)).alias("near")).where(F.size("near") > 0)
    best = F.array_min(F.transform("near", lambda other: F.struct((-other["n"]).alias("n"), other["word"].alias("word"))))
    found = near.select("word", F.size("near").alias("count"), best.alias("best")).groupBy("word").agg(
        F.sum("count").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near"))


def follow(forms: DataFrame) -> DataFrame:
    """Columns word and root: where the links from word to form end.

    Every round doubles how far a link reaches."""
    links = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = stored(links.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if not links.where("moved").limit(1).count():
            return links.drop("moved")
        links = links.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Lead every word of the texts to the spelling that it most likely is a variant of.

    Words are runs of Latin letters, with A-Z in lower case, of at least
    ``min_length`` letters (five or more) that occur ``min_count`` times or more.
    A word's form is its most frequent neighbour, one letter apart, if that is at
    least twice as frequent as the word itself.

    Returns one row per word: word, form (null if none), root (the end of the
    chain of forms; the word itself if it has none), n, n_near (all neighbours)
    and form_n. Null and empty texts hold no words; without words there are no rows."""
    words = stored(count_words(docs, text_col, max(min_length, SHALLOW + 1), min_count), "word-counts")
    near = words.join(neighbours(words), "word", "left")
    is_form = F.col("near_n") >= 2 * F.col("n")
    forms = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "word-forms")
    return forms.join(follow(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
