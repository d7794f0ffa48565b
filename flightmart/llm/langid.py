"""Language identification by prediction with partial matching.

For each language a tree of byte contexts holds how often each byte followed.  The code length of
a byte is that of its longest known context; where the context has never seen the byte, an escape
is paid and the next shorter context predicts.  The language whose tree gives a text the shortest
code wins.  The counts are frozen after training, so every code length is worked out once and a
text is scored by table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from flightmart.llm.common import labelled_sample

ORDER = 3
DOCUMENTS_PER_LANGUAGE = 400
UNDETERMINED = "und"

# Bytes scored at a time, which bounds the memory of very long texts.
SLICE_BYTES = 1 << 20


@dataclass
class LanguageModel:
    """Context trees of all languages, merged.

    A node stands for a run of bytes; node 0 for the empty one.  ``children[node, symbol]`` is the
    node one byte longer, or 0 where no language has seen it.  ``bits[node]`` holds the code length
    of the node's last byte after the bytes before it, ``escapes[node]`` the cost of leaving the
    node's context, both for each language.
    """

    languages: list[str]
    symbols: np.ndarray
    children: np.ndarray
    bits: np.ndarray
    escapes: np.ndarray
    order: int

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for ``text``."""
        data = np.frombuffer(_prepared(text, self.order), np.uint8)
        total = np.zeros(len(self.languages))
        for start in range(self.order, len(data), SLICE_BYTES):
            total += self._slice(self.symbols[data[start - self.order : start + SLICE_BYTES]])
        return total

    def _slice(self, data: np.ndarray) -> np.ndarray:
        """Code lengths of ``data`` after its first ``order`` symbols."""
        total = np.zeros(len(self.languages))
        at = np.arange(self.order, len(data))
        for order in range(self.order, -1, -1):
            context = np.zeros(len(at), np.int64)
            for back in range(order, 0, -1):
                context = self._step(context, data[at - back], root=back == order)
            node = self._step(context, data[at], root=order == 0)
            known = node > 0
            total += self.bits[node[known]].sum(axis=0, dtype=np.float64)
            left = context[~known]
            # A context that no language has seen is skipped for free.
            total += self.escapes[left if order == 0 else left[left > 0]].sum(axis=0, dtype=np.float64)
            at = at[~known]
        # Bytes that no language has seen cost the same everywhere.
        return total + 8.0 * len(at)

    def _step(self, node: np.ndarray, symbol: np.ndarray, root: bool) -> np.ndarray:
        """Child of each node; node 0 has children only where it stands for the root."""
        child = self.children[node, symbol]
        return child if root else np.where(node > 0, child, 0)


def _prepared(text: str, order: int) -> bytes:
    """Lower-cased bytes after a start mark as long as the longest context."""
    return b"\n" * order + text.lower().encode("utf-8", "replace")


def train(texts: dict[str, list[str]], order: int = ORDER) -> LanguageModel:
    """Count the contexts of ``texts``, given by language, and work out all code lengths."""
    languages = sorted(texts)
    if not languages:
        none = np.zeros((1, 0))
        return LanguageModel([], np.zeros(256, np.int64), np.zeros((1, 1), np.int32), none, none, order)
    data = {lang: np.frombuffer(b"".join(_prepared(t, order) for t in texts[lang]), np.uint8) for lang in languages}
    seen = np.unique(np.concatenate([*data.values(), np.zeros(1, np.uint8)]))
    symbols = np.full(256, len(seen), np.int64)  # one more symbol stands for all unseen bytes
    symbols[seen] = np.arange(len(seen))
    width = len(seen) + 1

    count = len(languages)
    children = np.zeros((1, width), np.int64)
    bits = np.full((1, count), 8.0)
    escapes = np.zeros((1, count))
    nodes = {lang: np.zeros(len(data[lang]), np.int64) for lang in languages}
    suffix = np.zeros(1, np.int64)
    for length in range(1, order + 2):
        # Runs of this length: the node one byte shorter, and the byte that follows it.
        runs = {
            lang: nodes[lang][: len(data[lang]) - length + 1] * width + symbols[data[lang][length - 1 :]]
            for lang in languages
        }
        keys = np.unique(np.concatenate(list(runs.values())))
        parent, symbol = np.divmod(keys, width)
        first = len(children)
        children[parent, symbol] = first + np.arange(len(keys))
        times = np.stack([np.bincount(np.searchsorted(keys, runs[lang]), minlength=len(keys)) for lang in languages], 1)

        size = len(children)
        total, distinct = np.zeros((size, count)), np.zeros((size, count))
        np.add.at(total, parent, times)
        np.add.at(distinct, parent, times > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            leaving = np.where(total > 0, np.log2((total + distinct) / distinct), 0.0)
            found = np.log2((total + distinct)[parent] / times)
        # Without its first byte, each run is a node of the tree too.
        shorter = children[suffix[parent], symbol] if length > 1 else np.zeros(len(keys), np.int64)
        escapes = np.where(total > 0, leaving, escapes)
        bits = np.concatenate([bits, np.where(times > 0, found, leaving[parent] + bits[shorter])])
        escapes = np.concatenate([escapes, np.zeros((len(keys), count))])
        suffix = np.concatenate([suffix, shorter])
        if length <= order:  # the longest runs are no contexts
            children = np.concatenate([children, np.zeros((len(keys), width), np.int64)])
        nodes = {lang: first + np.searchsorted(keys, runs[lang]) for lang in languages}
    tables = children.astype(np.int32), bits.astype(np.float32), escapes.astype(np.float32)
    return LanguageModel(languages, symbols, *tables, order)


def fit(
    docs: DataFrame, learn_from: Column, per_language: int = DOCUMENTS_PER_LANGUAGE, order: int = ORDER
) -> LanguageModel:
    """Train on about ``per_language`` whole documents of each ``lang`` among the rows where ``learn_from`` holds."""
    usable = docs.where(learn_from & F.col("text").isNotNull())
    sample = labelled_sample(usable.select("doc_id", "text", "lang"), "lang", per_language)
    texts: dict[str, list[str]] = {}
    for row in sample.select("lang", "text").collect():
        texts.setdefault(row.lang, []).append(row.text)
    return train(texts, order)


def predict(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for each text.

    ``score`` is the winner's share of the probability that all languages give to the text, from 0
    to 1.  Whole texts count, however long; equal texts get equal values.  Null texts, texts without a letter, and all texts where no language was learned get
    ``und`` and 0.  A tie goes to the language that sorts first.
    """

    @pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_identify(t, model) for t in batch], columns=["lang", "score"])

    return identify(text)


def _identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    bits = model.code_lengths(text)
    best = int(bits.argmin())
    return model.languages[best], float(1 / np.exp2(bits[best] - bits).sum())
