"""Toxicity scores from a lexicon, tolerant of misspellings and aware of quotation.

The lexicon is a trie of whole words and stems (``idiot``, ``dumm*``). A word of a
text is matched by walking the trie and a Levenshtein automaton together: a state
is a set of trie nodes with the edits spent so far. States are built when they are
first reached and kept, so most words are settled after two or three characters.

``fit_lexicon`` learns terms from labelled documents. A hit counts for its term's
share of toxic documents, less for each edit, and much less where its surroundings
report the word instead of using it: quotation marks on both sides and a verb such
as "said".
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Insults that count without evidence from labels. A * stands for any ending.
COMMON_TERMS = (
    "idiot*", "moron*", "stupid*", "loser", "losers", "pathetic", "scum", "worthless", "disgusting", "imbecile*", "dumbass", "bastard*",
    "dummkopf", "abschaum", "vollidiot*", "trottel", "connard*", "imbécile*", "abruti*", "estúpid*", "imbécil*", "pendejo*", "gilipollas",
)

#: Ordinary words that one edit turns into an insult; they need no clean documents to be known. A * stands for any ending.
HARMLESS = (
    "idiom*", "moon*", "morn*", "mormon*", "morton*", "maronit*", "bustard*", "abouti*", "abrupti*",
    "lose", "loses", "looser", "lower*", "lover*", "laser*", "loner*",
)

#: Verbs and nouns that report what someone else said.
REPORTING = frozenset(
    "said says say called calls wrote writes quote quoted word term insult sagte sagt schrieb nannte wort dit écrit appelé mot dijo llamó escribió palabra".split()
)

#: Quotation marks that belong together. Where a mark can do both, or be an apostrophe, its neighbours tell what it is.
QUOTATION_MARKS = tuple(
    re.compile(f"(?P<opening>{opening})|(?P<closing>{closing})")
    for opening, closing in (
        (r"(?<!\w)\"(?=\S)|(?<=\s)\"(?=\s)", r"(?<=\S)\"(?!\w)"),
        (r"(?<!\w)'(?=\S)", r"(?<=\S)'(?!\w)"),
        (r"(?<!\w)‘", r"’(?!\w)"), (r"‚", r"‘(?!\w)"),
        ("“", "”"), ("„", "[“”]"), ("«", "»"), (r"(?<!\w)»(?=\S)", r"(?<=\S)«(?!\w)"),
    )
)

#: Characters around a hit that are searched for quotation marks and reporting words.
WINDOW = 80

#: Labelled documents per class that the lexicon is learned from at most.
MAX_ROWS_PER_CLASS = 3000

STEM_CHARS = (4, 5, 6, 7)
PRIOR = 0.85
QUOTED = 0.4
WORD = re.compile(r"[^\W_]+")


class Term(NamedTuple):
    """A lexicon entry: ``text`` ends with * for a stem; ``weight`` is the chance that a document with it is toxic."""

    text: str
    weight: float


def allowed_edits(term: str) -> int:
    """Edits that a misspelling of ``term`` may have, in a stem before its ending; none for short and harmless terms."""
    length = len(term.removesuffix("*"))
    return 0 if term in HARMLESS or length < 5 else 1 if length < 9 else 2


class State(dict):
    """An automaton state by next character. ``hit`` is the best (edits, term) if the word ends here; ``settled`` if no more characters matter."""

    __slots__ = ("hit", "matcher", "places", "settled", "stem")

    def __missing__(self, char: str) -> State:
        self[char] = state = self.matcher.state(*self.matcher.after(self.places, self.stem, char))
        return state


class Matcher:
    """Finds the lexicon term that a word is or misspells.

    The first character must be right, and so must the last one of a stem, or any
    word that begins almost like the stem would count.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.words: dict[int, tuple[str, int]] = {}
        self.stems: dict[int, tuple[str, int]] = {}
        self.reach = [0]  # the most edits that a term below a node allows
        for term in terms:
            node, edits = 0, allowed_edits(term)
            for char in term.removesuffix("*"):
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.reach.append(0)
                node = self.children[node][char]
                self.reach[node] = max(self.reach[node], edits)
            (self.stems if term.endswith("*") else self.words)[node] = (term, edits)
        self.states: dict[tuple, State] = {}
        self.start = self.state(frozenset({(0, 0, "")}), None)

    def after(self, places: frozenset, stem: tuple[int, str] | None, char: str) -> tuple[frozenset, tuple[int, str] | None]:
        """Places reached by ``char``, and the best stem that the word has begun with so far.

        A place is a node, the edits so far, and the character still owed by a swap.
        """
        found, right = set(), set()
        for node, edits, owed in places:
            if owed:
                if char == owed:
                    right.add((node, edits, ""))
                continue
            if char in self.children[node]:
                right.add((self.children[node][char], edits, ""))
            if node and edits < self.reach[node]:
                found.add((node, edits + 1, ""))  # a character too many
                for label, child in self.children[node].items():
                    found.add((child, edits + 1, ""))  # a wrong character
                    if char in self.children[child]:
                        found.add((self.children[child][char], edits + 1, label))  # two characters swapped
        begun = [(edits, self.stems[n][0]) for n, edits, _ in right if n in self.stems and edits <= self.stems[n][1]]
        stem = min([*begun, stem] if stem else begun, default=None)
        found |= right
        todo = list(found)
        while todo:  # characters left out
            node, edits, owed = todo.pop()
            if node and not owed and edits < self.reach[node]:
                for child in self.children[node].values():
                    if (place := (child, edits + 1, "")) not in found:
                        found.add(place)
                        todo.append(place)
        return frozenset(p for p in found if p[1] <= self.reach[p[0]] and (not stem or p[1] <= stem[0])), stem

    def state(self, places: frozenset, stem: tuple[int, str] | None) -> State:
        if (places, stem) not in self.states:
            state = self.states[places, stem] = State()
            state.matcher, state.places, state.stem = self, places, stem
            hits = [(edits, self.words[n][0]) for n, edits, owed in places if n in self.words and not owed and edits <= self.words[n][1]]
            state.hit = min([*hits, stem] if stem else hits, default=None)
            state.settled = not places
        return self.states[places, stem]

    def find(self, word: str) -> tuple[int, str] | None:
        """(edits, term) of the closest term, or None."""
        state = self.start
        for char in word:
            state = state[char]
            if state.settled:
                break
        return state.hit


def is_reported(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` stands in quotation marks near a word that reports speech."""
    low, high = max(0, start - WINDOW), end + WINDOW
    for marks in QUOTATION_MARKS:
        opened = closed = None
        for mark in marks.finditer(text, low, high + 1):
            if mark.start() < start:
                opened = mark
            elif mark.start() >= end:
                closed = mark
                break
        if opened and closed and opened["opening"] and closed["closing"]:
            if not REPORTING.isdisjoint(WORD.findall(text[low : opened.start()]) + WORD.findall(text[closed.end() : high])):
                return True
    return False


def score_text(text: str, matcher: Matcher, weights: dict[str, float], known: frozenset[str]) -> tuple[float, list[str]]:
    """The score of a text from 0 to 1, and the words that caused it. ``known`` words are no misspellings."""
    text = text.lower()
    hits = {}
    for word in set(WORD.findall(text)):
        hit = matcher.find(word)
        if hit and weights[hit[1]] and not (hit[0] and word in known):
            hits[word] = weights[hit[1]] * 0.9 ** hit[0]
    if not hits:
        return 0.0, []
    calm, quoted = 1.0, 0.0
    for found in WORD.finditer(text):
        weight = hits.get(found[0])
        if weight is None:
            continue
        if is_reported(text, found.start(), found.end()):
            quoted = max(quoted, weight * QUOTED)
        else:
            calm *= 1 - weight
    return 1 - calm * (1 - quoted), sorted(hits)


def held_out(doc_id: Column) -> Column:
    """The third of all ids whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def training_sample(docs: DataFrame, labels: DataFrame, max_rows_per_class: int = MAX_ROWS_PER_CLASS) -> DataFrame:
    """``doc_id, text, toxic`` of at most ``max_rows_per_class`` labelled documents of each class.

    Chosen by a hash of the id, without the held-out third. The chosen ids are
    few enough to send to every task.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    parts = [usable.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows_per_class) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id")


def fit_lexicon(sample: DataFrame) -> tuple[list[Term], frozenset[str]]:
    """Terms that tell the toxic documents of ``sample`` (doc_id, text, toxic) apart, and known words close to one.

    Candidates are words and stems that almost only toxic documents have, in more
    of them than chance explains. Of these, the fewest that together explain the
    toxic documents are taken, so words that merely repeat in copies of one
    document are not. ``COMMON_TERMS`` are added unless the labels speak against
    them; without labelled rows they are all there is. ``HARMLESS`` ones weigh nothing.
    """
    words = F.array_distinct(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"))
    stems = [_stems(F.col("words"), n) for n in STEM_CHARS]
    terms = F.array_distinct(F.concat(F.filter("words", lambda w: F.length(w) > 2), *stems))
    rows = sample.withColumn("words", words).select("doc_id", "toxic", F.explode(terms).alias("term"))
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = rows.groupBy("term").agg(
        F.sum("toxic").alias("in_toxic"),
        F.sum(1 - F.col("toxic")).alias("in_clean"),
        F.sum(F.when(F.col("toxic") == 1, F.xxhash64("doc_id") % (1 << 40))).alias("who"),
    )
    chosen: dict[str, float] = {}
    if toxic and clean:
        # So many toxic documents in a row are unlikely for any of a million random terms.
        least = math.ceil(math.log(1e-8) / math.log(toxic / (toxic + clean)))
        telling = counts.filter((F.col("in_toxic") >= least) & (F.col("in_clean") * toxic <= 0.02 * F.col("in_toxic") * clean))
        # Terms that stand in the same documents are one candidate: the longest.
        telling = telling.groupBy("who", "in_toxic").agg(F.max_by("term", F.struct(F.length("term"), "term")).alias("term"), F.min("in_clean").alias("in_clean"))
        covers, precision, cost = defaultdict(set), {}, {}
        for row in rows.filter("toxic = 1").join(telling.select("term", "in_toxic", "in_clean"), "term").select("term", "doc_id", "in_toxic", "in_clean").toLocalIterator():
            covers[row["term"]].add(row["doc_id"])
            cost[row["term"]] = 20 * row["in_clean"] * toxic / clean  # a clean document hit outweighs 20 toxic ones found
            precision[row["term"]] = (row["in_toxic"] / toxic + 1e-3) / (row["in_toxic"] / toxic + row["in_clean"] / clean + 2e-3)
        open_ids = set().union(*covers.values()) if covers else set()
        while covers:
            gain, _, best = max((len(ids & open_ids) - cost[t], len(t), t) for t, ids in covers.items())
            if gain < min(least, 8):
                break
            open_ids -= covers.pop(best)
            chosen[best] = precision[best]
    against = {r["term"] for r in counts.filter(F.col("term").isin(*COMMON_TERMS) & (F.col("in_clean") * max(toxic, 1) > F.col("in_toxic") * max(clean, 1))).collect()}
    for term in COMMON_TERMS:
        if term not in against:
            chosen.setdefault(term, PRIOR)
    for term in HARMLESS:
        chosen.setdefault(term, 0.0)
    lexicon = [Term(t, w) for t, w in sorted(chosen.items())]
    return lexicon, _known_words(sample.filter("toxic = 0"), lexicon)


def _stems(words: Column, length: int) -> Column:
    return F.transform(F.filter(words, lambda w: F.length(w) > length), lambda w: F.concat(F.substring(w, 1, length), F.lit("*")))


def _known_words(clean: DataFrame, lexicon: list[Term]) -> frozenset[str]:
    """Words of clean documents that look like misspelled terms; at most as many as terms have misspellings."""
    terms = [t.text for t in lexicon]

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher, found = Matcher(terms), set()
        for batch in batches:
            for text in batch["text"].to_pylist():
                found.update(w for w in set(WORD.findall((text or "").lower())) if (hit := matcher.find(w)) and hit[0])
        yield pa.RecordBatch.from_pydict({"word": pa.array(sorted(found), pa.string())})

    return frozenset(r["word"] for r in clean.select("text").mapInArrow(near, "word string").distinct().collect())


def score_toxicity(docs: DataFrame, lexicon: list[Term], known: frozenset[str] = frozenset()) -> DataFrame:
    """``doc_id``, the toxicity ``score`` from 0 to 1 and the matched ``terms`` of every document.

    Whole texts are scored. Null and empty texts, and those without a hit, score 0.
    Repeated rows score alike, and only ``doc_id`` and ``text`` are read.
    """
    weights = {t.text: t.weight for t in lexicon}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(list(weights))
        for batch in batches:
            scored = [score_text(t.as_py() or "", matcher, weights, known) for t in batch["text"]]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "score": pa.array([s for s, _ in scored], pa.float64()),
                    "terms": pa.array([t for _, t in scored], pa.list_(pa.string())),
                }
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, terms array<string>")


def drop_toxic(docs: DataFrame, lexicon: list[Term], known: frozenset[str], most: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``most``, unchanged and in one pass. Null texts stay."""
    weights = {t.text: t.weight for t in lexicon}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(list(weights))
        for batch in batches:
            yield batch.filter(pa.array([score_text(t.as_py() or "", matcher, weights, known)[0] < most for t in batch["text"]], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
