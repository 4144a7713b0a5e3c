"""Token counts under a unigram model, with prefixes of words scored once.

The unigram model segments a word into the pieces with the highest total score.
The forward scores of that search depend only on what was read so far, so words
with a common prefix share them: the distinct words form a trie, each node of
which is scored once, and the nodes where words end hold their token counts.
Sorted words are that trie in depth-first order, and only the branch at hand is
kept in memory.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.stored import slices
from ledgerlake.llm.words import WordTable

#: Stands for the white space in front of a word.
WORD_START = "▁".encode()
#: Scores are whole numbers, so that equal sums are equal however they come about.
SCORE_UNIT = 1 << 20
#: Added to ranks: the larger, the more alike are the chances of the first pieces.
RANK_SHIFT = 1000


@lru_cache(maxsize=2)
def piece_scores(path: str) -> dict[bytes, int]:
    """Log-probabilities of the pieces in a sentencepiece file.

    The file ranks its pieces; the Zipf-Mandelbrot law turns ranks into
    probabilities.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / (rank + RANK_SHIFT) for rank in range(len(usable)))
    return {model.id_to_piece(i).encode(): -round(SCORE_UNIT * log((rank + RANK_SHIFT) * total)) for rank, i in enumerate(usable)}


def word_tokens(words: list[bytes], scores: dict[bytes, int]) -> np.ndarray:
    """Tokens in the best segmentation of each word; of equally good ones, the shortest counts.

    A byte that no piece covers is a token of its own, at a score below all pieces.
    """
    longest = max(map(len, scores), default=0)
    unknown = min(scores.values(), default=0) - 10 * SCORE_UNIT
    out = np.zeros(len(words), np.int64)
    branch = b""
    # At each depth of the branch: the best score of the prefix so far, and its tokens.
    best, tokens = [0], [0]
    for number in sorted(range(len(words)), key=words.__getitem__):
        word = words[number]
        shared = len(os.path.commonprefix((branch, word)))
        del best[shared + 1 :], tokens[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            top, count = best[-1] + unknown, tokens[-1] + 1
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    total = best[start] + score
                    if total > top or total == top and tokens[start] + 1 < count:
                        top, count = total, tokens[start] + 1
            best.append(top)
            tokens.append(count)
        out[number] = tokens[-1]
        branch = word
    return out


@lru_cache(maxsize=1)
def _counted(vocabulary: str) -> WordTable:
    scores = piece_scores(vocabulary)
    return WordTable(lambda words: word_tokens([WORD_START + word for word in words], scores))


def count_tokens(docs: DataFrame, keep: list[str], vocabulary: str) -> DataFrame:
    """``row`` (a struct of the columns ``keep``), ``n_bytes``, ``n_words`` and ``n_tokens`` of ``text``.

    A null text counts as empty and has no tokens.  Words end at ASCII white
    space, which belongs to the word after it.  Rows are counted one by one,
    repeated ones too; an empty table gives an empty result.
    """
    whole = docs.select(F.struct(*keep).alias("row"), "text")
    names = ("n_bytes", "n_words", "n_tokens")
    schema = T.StructType([whole.schema["row"], *(T.StructField(name, T.LongType()) for name in names)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 16_000_000):
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            words, tokens = _counted(vocabulary).look_up(texts)
            columns = [[*map(len, texts)], [*map(len, words)], [int(tokens[own].sum()) for own in words]]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c, pa.int64()) for c in columns)], ["row", *names])

    return whole.mapInArrow(count, schema)


def default_vocabulary() -> str:
    """The ranked pieces in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
