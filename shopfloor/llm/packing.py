"""Pack documents into fixed-size training sequences, in their stored order.

Windows over the stream of token ids end at document or sentence boundaries
where that costs little.  Dynamic programming picks the cuts with the smallest
sum of padding and of penalties for cutting a document; a monotone queue holds
the possible starts of a window, so the work grows with the number of
boundaries only.  Each task packs its own documents; no shuffle is needed.
"""

from __future__ import annotations

import os
import string
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm.common import read_table, text_blocks, utf8

SEQUENCE = 2048
END_OF_TEXT = 1
STREAM = 2_000_000  # ids cut at once; the last window of each such stream is padded
STEP = 64  # ids between the cuts allowed inside a sentence
SENTENCE_CUT, INNER_CUT = 4, 24  # penalties, in ids of padding
KNOWN_WORDS = 400_000  # words whose ids a worker keeps, once or twice over
MARKS = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'  # an apostrophe may belong to a contraction
GAP, OTHER, LETTER, MARK = range(4)
KINDS = np.full(256, OTHER, np.uint8)
KINDS[list(b" \n")] = GAP
KINDS[list(string.ascii_letters.encode())] = LETTER
KINDS[list(MARKS)] = MARK


class WordIds:
    """Token ids by white-space separated word.

    The tokenizer drops white space and never joins words across it, nor a letter
    with one of the ``MARKS`` after it, so a word has the same ids in every text.
    Frequent words are encoded only once: when ``KNOWN_WORDS`` are known, those not met
    again before the next time are forgotten.
    """

    def __init__(self, path: str):
        self.tokenizer, self.known, self.before = Tokenizer.from_file(path), {}, {}
        ends = map(self.tokenizer.token_to_id, (".</w>", "!</w>", "?</w>"))
        self.sentence_ends = [i for i in ends if i is not None]
        upper, lower = (self.tokenizer.encode(x, add_special_tokens=False).ids for x in "Aa")
        self.ignores_case = upper == lower
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode_new(self, words: list[bytes]) -> None:
        """Add the ids of ``words``; those of letters only are encoded as one text and told apart by their ends."""
        plain = [w for w in words if w.isalpha()]
        ids = np.array(self.tokenizer.encode(b" ".join(plain).decode(), add_special_tokens=False).ids, "<u4")
        ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * 4).tolist() if len(ids) else []
        if len(ends) == len(plain):
            data = ids.tobytes()
            self.known.update(zip(plain, (data[start:end] for start, end in zip([0, *ends], ends))))
            words = [w for w in words if not w.isalpha()]
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(words, encoded))

    def encode(self, texts: list[str] | list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of each text, given as a string or in UTF-8."""
        texts = [t.encode() if isinstance(t, str) else t for t in texts]
        data = b" ".join(texts) + b" "
        if self.ignores_case:
            data = data.lower()  # A-Z only
        kind = KINDS[np.frombuffer(data, np.uint8)]
        gap = kind == GAP
        edges = np.flatnonzero((gap[1:] != gap[:-1]) | (kind[:-1] == LETTER) & (kind[1:] == MARK)) + 1
        edges = np.r_[0, edges, len(data)].astype(np.int32)
        pieces = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
            None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()  # words and gaps
        words = pieces.dictionary.to_pylist()
        missing = [w for w in words if w not in self.known]
        self.known.update((w, self.before[w]) for w in missing if w in self.before)
        self.encode_new([w for w in missing if w not in self.before])
        encoded = pa.array([self.known[w] for w in words], pa.binary()).take(pieces.indices)
        if len(self.known) > KNOWN_WORDS:
            self.known, self.before = {}, self.known
        places = np.frombuffer(encoded.buffers()[1], np.int32)
        # A text ends where a gap begins, or inside one if it ends in white space; gaps have no ids.
        ends = places[np.searchsorted(edges, np.cumsum([len(t) + 1 for t in texts]) - 1)].tolist()
        ids = encoded.buffers()[2].to_pybytes() if encoded.buffers()[2] else b""
        return [ids[start:end] for start, end in zip([0, *ends], ends)]


WORD_IDS: dict[str, WordIds] = {}  # by tokenizer file, kept for a worker's later tasks


def word_ids(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores
    if path not in WORD_IDS:
        WORD_IDS[path] = WordIds(path)
    return WORD_IDS[path]


def choose_cuts(places: list[int], penalties: list[int], size: int) -> list[int]:
    """Cuts from ``places`` (ascending, first and last included), at most ``size``
    apart, with the least padding plus penalties."""
    cost, back, queue = [places[0]], [0], deque([0])  # cost: of the best way, plus the place
    for j in range(1, len(places)):
        while places[queue[0]] < places[j] - size:
            queue.popleft()
        back.append(queue[0])
        cost.append(cost[queue[0]] + size + penalties[j])
        while queue and cost[queue[-1]] >= cost[j]:
            queue.pop()
        queue.append(j)
    cuts = [j := len(places) - 1]
    while j:
        cuts.append(j := back[j])
    return [places[j] for j in reversed(cuts)]


def cut_stream(ids: np.ndarray, ends: np.ndarray, sentence_ends: list[int], size: int) -> np.ndarray:
    """Window bounds for documents laid end to end; ``ends`` are the documents' ends."""
    step = min(STEP, size)
    penalties = np.full(len(ids) + 1, -1, np.int8)  # by place; -1: no cut
    is_end = np.zeros(len(ids), bool)
    for i in sentence_ends:
        is_end |= ids == i
    penalties[np.flatnonzero(is_end) + 1] = SENTENCE_CUT
    penalties[ends - 1] = -1  # only the end mark follows
    penalties[ends] = penalties[0] = 0
    places = np.flatnonzero(penalties >= 0)
    more = (np.diff(places) - 1) // step  # cuts inside each sentence
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    penalties[np.repeat(places[:-1], more) + nth * step] = INNER_CUT
    places = np.flatnonzero(penalties >= 0)
    return np.array(choose_cuts(places.tolist(), penalties[places].tolist(), size))


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", id_column: str = "doc_id",
                   size: int = SEQUENCE) -> DataFrame:
    """Pieces of documents, placed in sequences of at most ``size`` token ids.

    ``tokenizer`` is a tokenizer file that every executor can open.  A document
    is its ids and an end mark (1); a null or empty text is just the mark.
    Returns ``id_column``, ``start`` (the document's ids before the piece),
    ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  Every id is in exactly one piece, and pieces
    keep the documents' order.
    """
    mark = np.array([END_OF_TEXT], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        sequence = TaskContext.get().partitionId() << 32
        names, parts, held = [], [], 0

        def pack() -> pa.RecordBatch:
            nonlocal sequence
            data = b"".join(parts)
            ids, ends = np.frombuffer(data, "<u4"), np.cumsum([len(p) // 4 for p in parts])
            cuts = cut_stream(ids, ends, encoder.sentence_ends, size)
            bounds = np.union1d(cuts, ends)
            begins = bounds[:-1]
            doc = np.searchsorted(ends, begins, side="right")
            window = np.searchsorted(cuts, begins, side="right") - 1
            first = np.r_[0, ends[:-1]]
            pieces = pa.Array.from_buffers(pa.binary(), len(begins), [
                None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(data)])
            out = pa.RecordBatch.from_arrays([
                pa.concat_arrays(names).take(pa.array(doc)), pa.array(begins - first[doc]), pieces,
                pa.array((ends - first)[doc]), pa.array(window + sequence),
                pa.array(begins - cuts[window])],
                names=[id_column, "start", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts) - 1
            return out

        for batch in batches:
            encoded = [ids for block in text_blocks([batch], "t") for ids in encoder.encode(block.column("t").to_pylist())]
            for since in range(0, batch.num_rows, 256):
                own = encoded[since:since + 256]
                names.append(batch.column(0).slice(since, 256))
                parts += [ids + mark for ids in own]
                held += sum(map(len, own)) // 4
                if held >= STREAM:
                    yield pack()
                    names, parts, held = [], [], 0
        if parts:
            yield pack()

    kind = dict(docs.dtypes)[id_column]
    return docs.select(id_column, utf8(text).alias("t")).mapInArrow(
        work, f"`{id_column}` {kind}, start bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences_job(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every stored document lies, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer or default_tokenizer())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
