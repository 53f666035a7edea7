from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from hostlake.llm.queries import tokenizer_file
from hostlake.llm.tokens import serialize_token_ids, make_text_encoder


def test_slicing_and_cache_eviction_preserve_token_ids(monkeypatch):
    monkeypatch.setattr("hostlake.llm.tokens._SLICE_BYTES", 40)
    monkeypatch.setattr("hostlake.llm.tokens._REMEMBERED_WORDS", 2)
    texts = [
        "",
        "one two",
        "Déjà vu, 東京! " * 30,
        "",
        " ",
        "three four five six seven eight nine ten",
        "It's 12.5%",
    ]
    tokenizer_json = Path(tokenizer_file()).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = make_text_encoder(tokenizer_json)
    expected = [
        serialize_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]
    assert encoder(pa.array(texts)).to_pylist() == expected
    assert encoder(pa.array([], pa.string())).to_pylist() == []
