import random
from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from salescope.llm import token_files
from salescope.llm.jobs import tokenizer_definition
from salescope.llm.katz import unpack


class _Shared:
    value = tokenizer_definition("word_bpe_49k.json")


def test_ids_of_odd_texts_equal_the_library():
    parts = ["a", "B", "é", "É", "ß", "µ", "ª", "İ", "don't", "'s", "'T", "###", "...", ",", "<|endoftext|>", "<|", "|>", " ", "  ", "\n", "\x0b", "\x1c",
             "\x85", " ", " ", "1", "23", "中文", "é", "́", "̸", "=", "\U0001f600", "_", "×", "\0", "Hello"]  # made up for the test
    draw = random.Random(3)
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(3000)] + [None]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": pa.array(texts, pa.string())})
    got = [unpack(ids.as_py(), np.uint32).tolist() for part in token_files._encode(_Shared, 1)(iter([batch])) for ids in part.column("ids")]
    library = Tokenizer.from_str(_Shared.value)
    assert got == [library.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]


def test_words_are_encoded_once_whatever_marks_follow():
    encoder = token_files._PieceEncoder(_Shared.value)
    encoder.pieces.lookup_column(pa.array(["Word", "word###", "WORD!!", "word,", "word,###", "12"]))
    assert list(encoder.words._codes) == [b"word"]
    assert list(encoder.others._codes) == [b"", b"###", b"!!", b",", b",###", b"12"]


def test_words_of_all_latin_letters_equal_the_library():
    letters = [chr(c) for c in (*range(65, 91), *range(97, 123), 0xAA, 0xB5, 0xBA, *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100))]
    words = [a + b for a in letters for b in letters[::7]]  # made up for the test
    ids, sizes = token_files._PieceEncoder(_Shared.value).pieces.lookup_column(pa.array(words))
    library = Tokenizer.from_str(_Shared.value)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode(w, add_special_tokens=False).ids for w in words]


def test_ids_are_counted_while_texts_are_encoded():
    texts = ["one two two", None, "x" * 3_000_000, "", "two, three"] * 4  # more than one slice
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": pa.array(texts, pa.string())})
    ids, counted, parts = Counter(), Counter(), 0
    for part in token_files._encode(_Shared, 1)(iter([batch])):
        parts += 1
        for blob, counts in zip(part.column("ids"), part.column("counts")):
            ids.update(unpack(blob.as_py(), np.uint32).tolist())
            counted.update(dict(counts.as_py()))
    assert parts > 1 and counted == ids and ids[1] == len(texts)
