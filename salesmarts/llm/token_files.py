"""Token ids of a corpus as flat binary files that training jobs map into memory.

The documents are split by ``doc_id`` into ranges. Each range gives one shard
of three flat little-endian files: ``.ids`` holds the token ids as unsigned
integers (16 bits if the vocabulary fits, else 32), ``.offsets`` the 64-bit
start of every document inside the shard and one last entry for its end, and
``.docs`` the 64-bit document ids. ``shards.json`` names the shards in order
with their bases, which are prefix sums of the shards' token counts, so
document ``i`` of a shard starts at ``base + offsets[i]`` of the corpus.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate, chain
from operator import attrgetter
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

END_ID = 0
_JOINED_BLANK = re.compile(r" (?<=\s )")
_PIECE_START = re.compile(r"(?<=\S) (?=\S)")
#: A word, marks behind it, and what follows a single line break: parts that the usual rule never joins.
_PARTS = r"^(?P<word>\pL+)(?P<marks>{0}*)(?P<line>(?:\n\pL*{0}*)?)$".format(r"[!-&(-/:-@\[-`{-~]")
#: How a byte-level vocabulary spells each byte; line breaks stay, to part words by.
_SPELLING = np.arange(256, dtype="<u2")
_SPELLING[[*range(33), *range(127, 161), 173]] = range(256, 324)
_SPELLING[10] = 10
#: Words whose ids a task remembers, about 130 MB.
KNOWN_WORDS = 500_000
#: Bytes of text that are encoded at a time.
PART_BYTES = 1 << 24
_MANIFEST = "shards.json"


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, np.ndarray, bool]:
    """The tokenizer, for every id whether its token starts with a blank, and whether texts are parted by the usual rule.

    That rule, of byte-level vocabularies by default, parts letters, digits,
    marks and white space, and keeps a blank with the word after it.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
    tokenizer = Tokenizer.from_str(definition)
    starts = np.zeros(tokenizer.get_vocab_size(), bool)
    starts[[i for token, i in tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True
    rule, added = tokenizer.pre_tokenizer, [f"a{token.content}" for token in tokenizer.get_added_tokens_decoder().values()]
    usual = isinstance(rule, ByteLevel) and rule.use_regex and not rule.add_prefix_space and tokenizer.normalizer is None
    whole = pc.extract_regex(pa.array(added, pa.string()), _PARTS).null_count == len(added)  # no added token lies inside such parts
    return tokenizer, starts, usual and whole and isinstance(tokenizer.model, BPE)


def _cut(ids: np.ndarray, cuts: np.ndarray) -> list[bytes]:
    flat, cuts = ids.tobytes(), (cuts * ids.itemsize).tolist()
    return [flat[a:b] for a, b in zip(cuts, cuts[1:])]


def _word_ids(words: list[str], tokenizer: Tokenizer, width: str) -> list[bytes]:
    """Ids of a blank and each word of letters, which the vocabulary's merges take as they are."""
    found = []
    for at in range(0, len(words), 10_000):
        text = " " + "\n ".join(words[at : at + 10_000])
        spelled = _SPELLING[np.frombuffer(text.encode(), np.uint8)].tobytes().decode("utf-16-le").split("\n")
        tokens = list(map(tokenizer.model.tokenize, spelled))
        cuts = np.cumsum([0, *map(len, tokens)])
        found += _cut(np.fromiter(map(attrgetter("id"), chain.from_iterable(tokens)), width, cuts[-1]), cuts)
    return found


def _text_ids(texts: list[str], tokenizer: Tokenizer, width: str) -> list[bytes]:
    return [np.array(e.ids, width).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _piece_ids(pieces: list[str], tokenizer: Tokenizer, starts: np.ndarray, width: str) -> list[bytes]:
    """Ids of any pieces of text that begin with a blank.

    Those without other white space are encoded many at a time, as one text,
    which a token with a blank parts again.
    """
    plain = [piece for piece in pieces if len(piece) > 1 and piece.isprintable() and " " not in piece[1:]]
    joined = _text_ids(["".join(plain[i : i + 1000]) for i in range(0, len(plain), 1000)], tokenizer, width)
    ids = np.frombuffer(b"".join(joined), width)
    found = dict(zip(plain, _cut(ids, np.r_[np.flatnonzero(starts[ids]), len(ids)]), strict=True))
    odd = [piece for piece in pieces if piece not in found]
    found.update(zip(odd, _text_ids(odd, tokenizer, width)))
    return [found[piece] for piece in pieces]


def _look_up(texts: list[str], definition: str, width: str, known: dict[str, bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Ids of all different pieces of the texts, each piece's place among them, and each text's first piece.

    A byte-level vocabulary never joins characters across a single blank that
    follows a word, so texts are parted there, and the blank and the piece
    after it are encoded once. A full ``known`` is emptied.
    """
    tokenizer, starts, usual = _tokenizer(definition)
    if len(known) > KNOWN_WORDS:
        known.clear()

    def ids_of(values: pa.Array, of_new: Callable[[list[str]], list[bytes]]) -> pa.Array:
        coded = values.dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # quicker than to_pylist
        new = [word for word in words if word not in known]
        known.update(zip(new, of_new(new), strict=True))
        return pa.array([known[word] for word in words], pa.large_binary()).take(coded.indices)

    joined = np.array([_JOINED_BLANK.search(text) is not None for text in texts], bool)
    split = pc.split_pattern(pa.array([text for text, odd in zip(texts, joined) if not odd], pa.large_string()), " ")
    if joined.any():
        apart = pa.array([_PIECE_START.split(text) for text, odd in zip(texts, joined) if odd], split.type)
        split = pa.concat_arrays([split, apart]).take(pa.array(np.argsort(np.argsort(joined, kind="stable"))))
    sizes, pieces = pc.list_value_length(split).to_numpy(), split.flatten()
    first = sizes.cumsum() - sizes  # the start of each text has no blank before it
    later = np.ones(len(pieces), bool)
    later[first] = False
    coded = pieces.filter(pa.array(later)).dictionary_encode()

    parts = pc.extract_regex(coded.dictionary, _PARTS)
    fits = pc.and_(parts.is_valid(), usual)
    word, marks, line = (pc.struct_field(parts.filter(fits), name) for name in ("word", "marks", "line"))
    bare = lambda new: _text_ids(new, tokenizer, width)
    columns = ids_of(word, lambda new: _word_ids(new, tokenizer, width)), ids_of(marks, bare), ids_of(line, bare)
    rest = pc.utf8_replace_slice(coded.dictionary.filter(pc.invert(fits)), 0, 0, " ")
    found = [
        pc.binary_join_element_wise(*columns, pa.scalar(b"", pa.large_binary())),
        ids_of(rest, lambda new: _piece_ids(new, tokenizer, starts, width)),
        pa.array(bare(pieces.take(pa.array(first)).to_pylist()), pa.large_binary()),
    ]
    order = np.argsort(np.argsort(~fits.to_numpy(zero_copy_only=False), kind="stable"))
    which = np.empty(len(pieces), np.int64)
    which[later] = order[coded.indices.to_numpy()]
    which[first] = len(order) + np.arange(len(texts))
    return pa.concat_arrays(found), which, first


def encode(texts: list[str], definition: str, width: str, known: dict[str, bytes]) -> list[bytes]:
    """Token ids of each whole text as flat integers of numpy type ``width``, the same as from encoding it at once.

    The caller keeps ``known``, the ids of words met before, for as long as it encodes.
    """
    found, which, first = _look_up(texts, definition, width, known)
    _, offsets, flat = found.take(pa.array(which)).buffers()
    cuts = np.frombuffer(offsets, np.int64)[[*first, len(which)]].tolist()
    return [flat[a:b].to_pybytes() for a, b in zip(cuts, cuts[1:])]


def count_tokens(texts: list[str], definition: str, known: dict[str, bytes]) -> np.ndarray:
    """How many token ids each whole text has; ``known`` holds the ids of words met before, as for ``encode``."""
    found, which, first = _look_up(texts, definition, "<u4", known)
    return np.add.reduceat(pc.binary_length(found).to_numpy()[which] // 4, first) if texts else np.empty(0, np.int64)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, shards: int | None = None) -> str:
    """Encode every text of ``docs`` into a new folder under ``folder`` and return its path.

    Texts are encoded whole, a NULL text as an empty one, and ``end_id`` ends
    every document. Shards follow ascending ``doc_id``; rows without one are
    left out. ``folder`` must be storage that all executors reach. A task
    writes under names of its own and the list of shards is written last, so
    an attempt that died or ran twice leaves nothing that readers see.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    width = "<u2" if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else "<u4"
    end = np.array([end_id], width).tobytes()
    target = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(target)
        name, offsets, ids = uuid.uuid4().hex, [0], []
        known: dict[str, bytes] = {}  # goes with the task
        store.create_dir(path)
        with store.open_output_stream(f"{path}/{name}.ids") as out:
            for batch in batches:
                ids += batch.column("doc_id").to_pylist()
                part = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64) // PART_BYTES
                cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
                for a, b in zip(cuts, cuts[1:]):
                    for flat in encode(batch.column("text").slice(a, b - a).to_pylist(), definition, width, known):
                        out.write(flat + end)
                        offsets.append(offsets[-1] + len(flat) // len(end) + 1)
        for kind, values in (("offsets", offsets), ("docs", ids)):
            with store.open_output_stream(f"{path}/{name}.{kind}") as out:
                out.write(np.array(values, "<u8" if kind == "offsets" else "<i8").tobytes())
        if ids:
            yield pa.RecordBatch.from_pydict({"first_doc": ids[:1], "name": [name], "tokens": [offsets[-1]], "docs": [len(ids)]})

    text = F.coalesce("text", F.lit("")).alias("text")
    wanted = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text)
    ranges = wanted.repartitionByRange(shards, "doc_id") if shards else wanted.repartitionByRange("doc_id")
    written = ranges.sortWithinPartitions("doc_id").mapInArrow(write, "first_doc long, name string, tokens long, docs long")
    found = sorted(written.collect())  # one row per shard
    bases = accumulate((row.tokens for row in found), initial=0)
    manifest = {"width": width, "shards": [{"name": r.name, "base": b, "tokens": r.tokens, "docs": r.docs} for r, b in zip(found, bases)]}
    store, path = fs.FileSystem.from_uri(target)
    store.create_dir(path)
    with store.open_output_stream(f"{path}/{_MANIFEST}") as out:
        out.write(json.dumps(manifest).encode())
    return target


def _mapped(store: fs.FileSystem, path: str, width: str) -> np.ndarray:
    """The file's numbers, mapped into memory where the file system is local."""
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, width, "r") if store.get_file_info(path).size else np.empty(0, width)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), width)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, ids_crc32) per document of the files in ``folder``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` includes
    the end id, and ``ids_crc32`` is the unsigned CRC-32 of the document's ids
    as little-endian unsigned 32-bit integers.
    """
    store, path = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{path}/{_MANIFEST}") as file:
        manifest = json.loads(file.read())
    width = manifest["width"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for name, base in zip(frame["name"], frame["base"]):
                ids, offsets, docs = (_mapped(store, f"{path}/{name}.{k}", w) for k, w in (("ids", width), ("offsets", "<u8"), ("docs", "<i8")))
                starts = offsets.astype(np.int64)
                sums = [crc32(ids[a:b].astype("<u4")) for a, b in zip(starts[:-1], starts[1:])]
                yield pd.DataFrame({"doc_id": docs, "start": base + starts[:-1], "n_tokens": np.diff(starts), "ids_crc32": sums})

    shards = [(s["name"], s["base"]) for s in manifest["shards"]]
    listed = spark.createDataFrame(shards, "name string, base long")
    return listed.repartition(max(1, len(shards)), "name").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
