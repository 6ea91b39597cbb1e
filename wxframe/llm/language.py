"""Language of a text, found in two steps.

A softmax regression picks the language family; inside a family, whose
languages share letters and endings, one linear support vector machine per pair
of languages decides, and the language that wins most pairs is taken. All models
read shares of hashed character n-grams and are fitted on a bounded sample of
labelled documents; every document is then scored whole, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxframe.llm.arrow import as_texts, slices

BUCKETS = 1 << 13
# Labelled documents per language that the models are fitted on, languages that
# are told apart, and characters in one piece of a long text.
TRAINING_DOCS, MAX_LANGUAGES, PIECE = 300, 100, 1 << 20
UNKNOWN = "und"
# Language codes by family. A language listed nowhere is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "celtic": "ga gd cy br",
    "uralic": "fi et hu",
    "indo-aryan": "hi ur bn pa gu mr ne si",
    "iranian": "fa ps ku tg",
    "semitic": "ar he mt am",
    "turkic": "tr az kk uz ky tk tt",
    "dravidian": "ta te kn ml",
    "austronesian": "id ms tl jv su mg",
    "sinitic": "zh yue",
    "tai": "th lo",
}


def family_of(lang: str) -> str:
    code = lang.lower().replace("_", "-").split("-")[0]
    return next((f for f, codes in FAMILIES.items() if code in codes.split()), lang)


def shares(texts: list[str]) -> np.ndarray:
    """Square roots of the shares of hashed 1-, 2- and 3-character sequences,
    one row per text. Runs of anything but letters count as one space."""
    counts = np.zeros((len(texts), BUCKETS), np.float32)
    for row, text in enumerate(texts):
        for start in range(0, len(text), PIECE):
            codes = np.frombuffer(f" {text[start : start + PIECE].lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
            plain = ((codes < 65) | ((codes > 90) & (codes < 97)) | ((codes > 122) & (codes < 170)) | ((codes > 0x2000) & (codes < 0x2C00))) & (codes != 39)
            codes = np.where(plain, 32, codes)[np.r_[True, ~(plain[1:] & plain[:-1])]].astype(np.uint32)
            gram = np.zeros(len(codes), np.uint32)
            for size in range(3):
                gram = gram[: len(codes) - size] * np.uint32(0x01000193) + codes[size:] + np.uint32(1)
                mixed = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B)
                counts[row] += np.bincount(mixed >> np.uint32(19), minlength=BUCKETS)
    return np.sqrt(counts / np.maximum(1, counts.sum(1, keepdims=True)))


@dataclass
class Model:
    """Families, their languages, and the weights (with a bias last) of the
    family regression and of every pair of languages in one family."""

    families: list[list[str]]
    family_weights: np.ndarray
    pairs: dict[tuple[str, str], np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of each row of ``x``."""
        raw = x @ self.family_weights[:-1] + self.family_weights[-1]
        chance = np.exp(raw - raw.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        family, lang, score = chance.argmax(1), np.empty(len(x), object), chance.max(1)
        for f in np.unique(family):
            mine, languages = np.flatnonzero(family == f), self.families[f]
            won, sure = np.zeros((len(mine), len(languages))), np.zeros((len(mine), len(languages)))
            for a, b in combinations(range(len(languages)), 2):
                weights = self.pairs[languages[a], languages[b]]
                first = 1 / (1 + np.exp(-np.clip(2 * (x[mine] @ weights[:-1] + weights[-1]), -50, 50)))
                won[:, a], won[:, b] = won[:, a] + (first >= 0.5), won[:, b] + (first < 0.5)
                sure[:, a], sure[:, b] = sure[:, a] + first, sure[:, b] + 1 - first
            others = max(1, len(languages) - 1)
            best = (won + sure / (others + 1)).argmax(1)
            lang[mine] = np.array(languages, object)[best]
            if len(languages) > 1:
                score[mine] *= sure[np.arange(len(mine)), best] / others
        return lang.tolist(), score


def _softmax_fit(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Multinomial logistic regression, classes weighing the same, by accelerated gradient steps."""
    x = np.c_[x, np.ones(len(x), np.float32)]
    balance = (1 / np.bincount(y, minlength=classes)[y] / classes).astype(np.float32)
    want = np.eye(classes, dtype=np.float32)[y]
    w = ahead = np.zeros((x.shape[1], classes), np.float32)
    for step in range(steps):
        raw = x @ ahead
        p = np.exp(raw - raw.max(1, keepdims=True))
        error = (p / p.sum(1, keepdims=True) - want) * balance[:, None]
        new = ahead - (x.T @ error + penalty * ahead)  # rows have norm sqrt(2): curvature below 1
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


def _margin_fit(x: np.ndarray, y: np.ndarray, steps: int = 200, penalty: float = 1e-3) -> np.ndarray:
    """Linear support vector machine (squared hinge loss) for labels 1 and -1,
    both weighing the same, by accelerated gradient steps."""
    x = np.c_[x, np.ones(len(x), np.float32)]
    balance = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - 0.24 * (-2 * x.T @ (balance * short * y) + penalty * ahead)
        w, ahead = new, new + step / (step + 3) * (new - w)
    return w


def fit(x: np.ndarray, langs: list[str]) -> Model:
    """Fit on rows of ``shares`` and their languages."""
    groups: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        groups.setdefault(family_of(lang), []).append(lang)
    families, of = list(groups.values()), np.array(langs, object)
    number = {lang: k for k, members in enumerate(families) for lang in members}
    weights = _softmax_fit(x, np.array([number[lang] for lang in langs]), len(families))
    pairs = {}
    for a, b in (pair for members in families for pair in combinations(members, 2)):
        rows = np.flatnonzero((of == a) | (of == b))
        pairs[a, b] = _margin_fit(x[rows], np.where(of[rows] == a, 1, -1).astype(np.float32))
    return Model(families, weights, pairs)


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def train(docs: DataFrame, sample: int = TRAINING_DOCS, text_col: str = "text", lang_col: str = "lang") -> Model | None:
    """Fit on up to ``sample`` documents of each of the MAX_LANGUAGES most
    frequent languages, picked by a hash of their text so that a rerun takes the
    same ones. Rows without a language or a letter are left out; None when none remain."""
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES).collect()}
    if not counts:
        return None
    # A share of every language that gives more than the sample with near certainty.
    keep = F.coalesce(*[F.when(F.col("lang") == lang, (2 * sample + 50) / n) for lang, n in counts.items()], F.lit(0.0))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    some = rows.withColumn("place", place).where(F.col("place") < keep * (1 << 30))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", rows=64):
            x = shares(as_texts(part.column("text")))
            cells = [(np.flatnonzero(r).astype("<i4").tobytes(), r[r > 0].astype("<f4").tobytes()) for r in x]
            yield pa.RecordBatch.from_arrays([part.column("lang"), part.column("place"), pa.array([b for b, _ in cells], pa.binary()), pa.array([v for _, v in cells], pa.binary())], names=["lang", "place", "buckets", "values"])

    found = some.mapInArrow(run, "lang string, place long, buckets binary, values binary").collect()
    taken: dict[str, list] = {}
    for r in sorted(found, key=lambda r: (r.lang, r.place, r.buckets)):
        if len(mine := taken.setdefault(r.lang, [])) < sample:
            mine.append(r)
    chosen = [r for rows in taken.values() for r in rows]
    x = np.zeros((len(chosen), BUCKETS), np.float32)
    for k, r in enumerate(chosen):
        x[k, np.frombuffer(r.buckets, "<i4")] = np.frombuffer(r.values, "<f4")
    return fit(x, [r.lang for r in chosen])


def identify(docs: DataFrame, model: Model | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) per row of ``docs``.

    NULL texts, texts without a letter, and all texts if there is no model are
    UNKNOWN with score 0. Repeated rows stay repeated, an empty table gives an
    empty result, other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.when(_has_letter(F.col(text_col)), F.col(text_col)).alias("text"))
    shared = source.sparkSession.sparkContext.broadcast(model)  # 32 KB per family and pair

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", rows=128):
            known = part.column("text").is_valid().to_numpy(zero_copy_only=False) & (shared.value is not None)
            lang, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
            if known.any():
                lang[known], score[known] = shared.value.predict(shares(part.column("text").filter(pa.array(known)).to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(lang.tolist(), pa.string()), pa.array(score)], names=["id", "lang_pred", "score"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
