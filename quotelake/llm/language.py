"""Language identification for texts that mix languages.

Each language has a distribution over hashed byte trigrams, counted over all labelled texts. A
text is taken as a mixture of languages, whose shares expectation-maximisation estimates; a
language is added only while it improves the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 15
SMOOTHING = 0.5
EM_STEPS = 12
#: Trigrams overlap, so a text holds about a third as many independent ones.
OVERLAP = 3
CHUNK_BYTES = 1 << 20
UNKNOWN = "und"

_GRAM_BYTES = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32 for b in range(256))
_PREDICTED = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("languages", pa.list_(
    pa.struct([("lang", pa.string()), ("share", pa.float64())])))])
PREDICTED = "struct<lang:string,score:double,languages:array<struct<lang:string,share:double>>>"


def trigram_counts(text: bytes) -> np.ndarray:
    """How often each trigram bucket occurs in the letters of a text; other ASCII characters count as one space."""
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    letters = b" " + b" ".join(text.translate(_GRAM_BYTES).split()) + b" "
    for at in range(0, len(letters) - 2, CHUNK_BYTES):
        a = np.frombuffer(letters[at:at + CHUNK_BYTES + 2], np.uint8).astype(np.uint32)
        code = (a[:-2] << np.uint32(16) | a[1:-1] << np.uint32(8) | a[2:]) * np.uint32(2654435761)
        total += np.bincount(code >> np.uint32(32 - BUCKET_BITS), minlength=len(total))
    return total


class Mixture:
    """Languages and their trigram probabilities (one column for each language)."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        self.chance = ((counts + SMOOTHING) / (counts + SMOOTHING).sum(0)).astype(np.float64)

    @staticmethod
    def _shares(chance: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, float]:
        """Mixture shares by expectation-maximisation, and the log-likelihood."""
        share = np.full(chance.shape[1], 1 / chance.shape[1])
        for _ in range(EM_STEPS if len(share) > 1 else 0):
            share = share * (chance.T @ (count / (chance @ share))) / count.sum()
        return share, float(count @ np.log(chance @ share))

    def predict(self, text: bytes) -> list[tuple[str, float]]:
        """The languages of a text with their shares, largest first."""
        count = trigram_counts(text)
        seen = np.flatnonzero(count)
        chance, count = self.chance[seen], count[seen]
        order = np.argsort(-self._shares(chance, count)[0], kind="stable")
        penalty = OVERLAP * np.log(max(2, count.sum() / OVERLAP)) / 2
        best, likelihood = self._shares(chance[:, order[:1]], count)
        for size in range(2, len(order) + 1):
            shares, better = self._shares(chance[:, order[:size]], count)
            if better - likelihood <= penalty:
                break
            best, likelihood = shares, better
        return sorted(zip((self.languages[i] for i in order), best.tolist()), key=lambda x: (-x[1], x[0]))


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Mixture:
    """Count trigrams over all rows with a text and a language.

    The driver receives at most 2**15 counts for each language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for own, words in zip(batch.column(0), batch.column(1)):
                own = own.as_py()
                totals[own] = totals.get(own, 0) + trigram_counts(words.as_py())
        for own, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch({"lang": [own] * len(seen), "bucket": seen.astype(np.int32), "n": total[seen]})

    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).cast("string"), F.col(text).cast("binary"))
    table = rows.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()
    names, which = np.unique(np.array(table["lang"].to_pylist(), dtype=object).astype(str), return_inverse=True)
    counts = np.zeros((1 << BUCKET_BITS, len(names)))
    counts[table["bucket"].to_numpy(), which] = table["n"].to_numpy()
    return Mixture(names.tolist(), counts)


def identify_languages(docs: DataFrame, model: Mixture, text: str = "text", into: str = "language") -> DataFrame:
    """Add the struct column ``into``: the main language, its share of the text, and all languages found.

    A text that is null or has no letter gets ``und`` and 0, as does every text when no language was learned.
    A column already named ``into`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTED)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = []
            for value in texts:
                value = value.as_py() or b""
                known = held.value.languages and any(map(str.isalpha, value.decode()))
                found = held.value.predict(value) if known else [(UNKNOWN, 0.0)]
                rows.append({"lang": found[0][0], "score": min(1.0, found[0][1]),
                             "languages": [{"lang": a, "share": b} for a, b in found if known]})
            yield pa.array(rows, _PREDICTED)

    return docs.withColumn(into, predict.asNondeterministic()(F.col(text).cast("binary")))


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that is kept from learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))
