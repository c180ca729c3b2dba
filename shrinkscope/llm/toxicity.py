"""Toxicity scores that see through disguised spelling.

A word such as ``1d10t``, ``i.d.i.o.t`` or ``idiooot`` is taken for a plain word
that went through a noisy channel.  All letters that its signs can stand for
form a lattice; the path that a character model finds likeliest (Viterbi)
replaces the word.  The restored text is scored by the words and word beginnings
that mark toxic texts, learned from labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shrinkscope.llm.language_model import Trie, count_codes
from shrinkscope.llm.words import ALPHANUMERIC, runs, split_words, sum_runs

#: Letters that a sign can stand for.
LOOKS_LIKE = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "*": "aeiou", "#": "h",
}
SIGN = "[" + re.escape("".join(LOOKS_LIKE)) + "]"
#: What a word can stand behind: white space, quotation marks and brackets.
BEFORE = r"\s\"'“”„‘’«»\[{<"
#: Signs that can also stand before a plain word, and the log10 cost of reading them so.
LEADING, APART = "(#", -0.8
#: Words with signs among their letters, letters set apart by one repeated sign or space, and letters repeated.
DISGUISED = (
    rf"(?i:[a-z]{SIGN}+[a-z]|(?:^|[{BEFORE}]){SIGN}{{1,2}}[a-z]{{2}}|\b[a-z](?:[ .*_-][a-z]){{3,}}\b|aaa|bbb|ccc|ddd|eee|fff|ggg|hhh|"
    r"iii|jjj|kkk|lll|mmm|nnn|ooo|ppp|qqq|rrr|sss|ttt|uuu|vvv|www|xxx|yyy|zzz)"
)
SPACED = re.compile(r"(?<![^\W_])[a-zA-Z](?:([ .*_-])[a-zA-Z])(?:\1[a-zA-Z]){2,}(?![^\W_])")
MIXED = re.compile(rf"(?<![^{BEFORE}])(?=\S*[a-zA-Z]){SIGN}{{0,2}}[a-zA-Z](?:{SIGN}|[a-zA-Z])*")
#: Signs at a word's end that are punctuation or decoration.
TRAILING = re.compile(r"(?:[!*#+(|]+|([$@])\1{2,})+$")
ALPHABET = "abcdefghijklmnopqrstuvwxyz "
#: Log10 costs of a sign standing for a letter, and of a letter said once more than meant.
DISGUISE, REPEAT = -0.3, -0.5


class Restorer:
    """Replaces disguised words; ``model[a, b, c]`` is the log10 probability of letter c after a and b."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()
        self.word = lru_cache(100_000)(self._word)

    def text(self, text: str) -> str:
        text = SPACED.sub(lambda m: m[0].replace(m[1], ""), text)
        return MIXED.sub(lambda m: self.word(m[0].lower()), text)

    def _word(self, word: str) -> str:
        """The likeliest reading of a word of letters and signs; a plain one stays."""
        core = TRAILING.sub("", word)
        steps = [(m[0][0], len(m[0])) for m in re.finditer(r"(.)\1*", core)]
        if all(c.isalpha() and n < 3 for c, n in steps):
            return word
        space = len(ALPHABET) - 1
        best = {(space, space): (0.0, "")}
        for i, (sign, n) in enumerate(steps):
            letters = sign if sign.isalpha() else LOOKS_LIKE[sign]
            reached: dict = {}
            for letter in letters:
                c = ALPHABET.index(letter)
                for copies in (1, 2) if n > 2 else (n,):
                    cost = (DISGUISE if sign != letter else 0.0) + REPEAT * (n != copies)
                    for (a, b), (score, path) in best.items():
                        score += cost + self.model[a][b][c]
                        a, b = b, c
                        if copies == 2:
                            score += self.model[a][b][c]
                            a = c
                        if score > reached.get((a, b), (-np.inf,))[0]:
                            reached[a, b] = (score, path + letter * copies)
            if i == 0 and sign in LEADING:
                reached[space, space] = (APART, sign * n)
            best = reached
        ends = ((s + self.model[a][b][space], path) for (a, b), (s, path) in best.items())
        return max(ends)[1] + word[len(core) :]


def letter_model(documents: DataFrame) -> np.ndarray:
    """Probabilities of a letter (or a word's end) after two others in the texts of ``documents``."""
    table = count_codes(documents, 2).toArrow()  # bytes after two bytes: bounded by the alphabet
    trie = Trie(table["code"].to_numpy().view(np.uint64), table["n"].to_numpy(), 2)
    letters = np.frombuffer(ALPHABET.encode(), np.uint8).astype(np.uint64)
    codes = (letters[:, None, None] << np.uint64(16)) | (letters[None, :, None] << np.uint64(8)) | letters
    return trie.rate(codes.ravel()).reshape(codes.shape)


PREFIXES = (4, 5, 6, 7)


def features(words: pa.Array) -> list[pa.Array]:
    """For each word the features it carries: itself, marked by a space, and its beginnings."""
    long = pc.utf8_length(words)
    starts = (pc.if_else(pc.greater_equal(long, n), pc.utf8_slice_codeunits(words, 0, n), None) for n in PREFIXES)
    return [pc.binary_join_element_wise(words, "", " "), *starts]


def restored_words(batch: pa.RecordBatch, restorer: Restorer):
    """The restored texts' words: each text's first, the word numbers, and the different words."""
    texts = batch.column(batch.schema.get_field_index("text")).fill_null("")
    odd = np.flatnonzero(pc.match_substring_regex(texts, DISGUISED).to_numpy(zero_copy_only=False))
    if len(odd):
        plain = texts.to_pylist()
        for i in odd:
            plain[i] = restorer.text(plain[i])
        texts = pa.array(plain, pa.string())
    words = split_words(texts, ALPHANUMERIC)
    coded = words.strings().dictionary_encode()
    return words, coded.indices.to_numpy(), coded.dictionary


class Classifier:
    """Adds up how strongly a text's different words point to toxicity."""

    def __init__(self, model: np.ndarray, marks: dict[str, float]):
        self.model, self.marks, self.weights, self.restorer = model, pa.array(marks, pa.string()), np.array([*marks.values(), 0.0]), None
        self.fit = np.zeros(4)

    def __getstate__(self):
        return self.__dict__ | {"restorer": None}

    def evidence(self, batch: pa.RecordBatch) -> np.ndarray:
        """Per text: a constant, the strongest marks' sum, their number and their share of the words, on log scales."""
        self.restorer = self.restorer or Restorer(self.model)
        words, numbers, different = restored_words(batch, self.restorer)
        weight = np.zeros(len(different))
        for feature in features(different):
            weight = np.maximum(weight, self.weights[pc.index_in(feature, value_set=self.marks).fill_null(-1).to_numpy()])
        weight = weight[numbers]
        total, n = sum_runs(weight, words.first), sum_runs(weight > 0, words.first)
        return np.stack([np.ones(len(n)), np.log1p(total), np.log1p(n), np.log1p(100 * n / np.maximum(words.per_text(), 1))], 1)

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(batch) @ self.fit, -30, 30)))


def logistic(evidence: DataFrame, n: int, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression of ``toxic`` on ``x`` (``n`` numbers), by Newton's method.

    Each step adds up slopes and curvatures where the rows lie.
    """
    w = np.zeros(n)
    for _ in range(30):

        def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n, n + 1))
            for batch in batches:
                x, y = batch.column(0).flatten().to_numpy().reshape(-1, n), batch.column(1).to_numpy()
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                total += np.column_stack([(x.T * (p * (1 - p))) @ x, x.T @ (y - p)])
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["total"])

        parts = evidence.mapInArrow(slopes, "total array<double>").collect()
        total = np.sum(sorted(r.total for r in parts), axis=0).reshape(n, n + 1)
        step = np.linalg.solve(total[:, :n] + ridge * np.eye(n), total[:, n] - ridge * w)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(documents: DataFrame, labels: DataFrame, least_documents: int = 3) -> Classifier:
    """Learn from all documents labelled toxic (1) or not (0) in ``labels`` (doc_id, toxic).

    How letters follow each other is learned from all ``documents``, labelled or not.

    A word or word beginning becomes a mark if it stands in at least
    ``least_documents`` toxic documents and in a ten times larger share of them
    than of the others.  With one label alone every text scores one half.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Labels grow with the documents, so they are not sent to every task.
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    labelled = texts.join(labels.hint("shuffle_hash"), "doc_id").select("text", "toxic")
    labelled = labelled.persist()
    model = letter_model(texts)  # spelling needs no labels, so every document teaches it

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in runs(batches, "text"):
            words, numbers, different = restored_words(batch, restorer)
            toxic = batch.column(1).to_numpy()
            pairs = np.unique(words.text_of_word() * max(len(different), 1) + numbers)
            text, word = np.divmod(pairs, max(len(different), 1))
            for feature in features(different):
                table = pa.table({"text": text, "feature": feature.take(pa.array(word))}).drop_null()
                table = table.group_by(["text", "feature"]).aggregate([])
                table = table.append_column("toxic", pa.array(toxic[table["text"].to_numpy()].astype(np.int64)))
                table = table.group_by("feature").aggregate([("toxic", "sum"), ("toxic", "count")])
                yield from table.select(["feature", "toxic_sum", "toxic_count"]).combine_chunks().to_batches()

    n = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    bad, good = n.get(1, 0), n.get(0, 0)
    found = (
        labelled.mapInArrow(count, "feature string, toxic_sum long, toxic_count long")
        .groupBy("feature").agg(F.sum("toxic_sum").alias("bad"), F.sum(F.expr("toxic_count - toxic_sum")).alias("good"))
        .where((F.col("bad") >= least_documents) & (F.col("bad") * (good + 1) >= 10 * (F.col("good") + 0.5) * (bad + 1)))
    )
    marks = {r.feature: float(np.log((r.bad + 0.5) / (bad + 1) * (good + 1) / (r.good + 0.5))) for r in found.collect()}
    classifier = Classifier(model, marks)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text"):
            x = pa.array([*classifier.evidence(batch)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([x, batch.column(1).cast(pa.float64())], ["x", "toxic"])

    if bad and good:
        evidence = labelled.mapInArrow(weigh, "x array<double>, toxic double").persist()
        classifier.fit = logistic(evidence, len(classifier.fit))
        evidence.unpersist()
    labelled.unpersist()
    return classifier


def score(documents: DataFrame, classifier: Classifier, column: str = "toxicity") -> DataFrame:
    """Add ``column``: how likely each whole text is toxic, from 0 to 1.

    All other columns stay; a column of that name is replaced.  A null text is
    scored as an empty one.
    """
    rows = documents.drop(column)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(classifier.score(batch))], [*batch.schema.names, column])

    return rows.mapInArrow(rate, StructType([*rows.schema, StructField(column, DoubleType())]))


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents that no label is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
