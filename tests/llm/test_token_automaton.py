"""The automaton against merging pair by pair, and whole texts against the tokenizers library."""

import json
import os
import random

import numpy as np
import pytest
from crease.llm.token_automaton import AutomatonTokenizer, compile_merges, encode_documents
from tokenizers import Tokenizer

TEXTS = [
    "The ground, DRY; isn't it? Ünïcode é é  x\x1cy z 12 3.4",
    "a<|endoftext|><|startoftext|> <|ENDOFTEXT|>d",
    None,
    "",
    " \n\t ",
    "word " * 3_000 + "x" * 3_000 + "ab" * 2_000,
    "e ́ 你好 \U0001f600\U0001f600 İstanbul ªb Ǆ ĳ হয় सड़क שׁ",
]


def merged(word, merges, suffix):
    """Byte-pair encoding as it is defined."""
    parts = [*word[:-1], word[-1] + suffix]
    while found := [(merges.index(p), i) for i, p in enumerate(zip(parts, parts[1:])) if p in merges]:
        _, i = min(found)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@pytest.mark.parametrize("suffix", ["", "</w>"])
def test_random_merges(suffix):
    r = random.Random(1)
    for _ in range(40):
        symbols = [*"abc", *(x + suffix for x in "abc")]
        tokens, merges = list(dict.fromkeys(symbols)), []
        for _ in range(14):
            a, b = r.choice([t for t in tokens if not suffix or not t.endswith(suffix)]), r.choice(tokens)
            if a + b not in tokens:
                tokens.append(a + b)
                merges.append((a, b))
        automaton = compile_merges({t: i for i, t in enumerate(tokens)}, merges, suffix)
        words = ["".join(r.choices("abc", k=r.randint(1, 12))) for _ in range(60)]
        ids, lengths = automaton.encode(words)
        found = [[tokens[i] for i in part] for part in np.split(ids, np.cumsum(lengths)[:-1])]
        assert found == [merged(w, merges, suffix) for w in words]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "small"])
def test_texts_as_the_library(spark, tmp_path, name):
    if name == "small":  # keeps white space in its tokens and has a decoder
        settings = json.loads(open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read())
        merges = settings["model"]["merges"] = settings["model"]["merges"][:500]
        made = {"".join(m.split(" ") if isinstance(m, str) else m) for m in merges}
        vocabulary = [t for t in settings["model"]["vocab"] if len(t) == 1 or t in made]
        settings["model"]["vocab"] = {t: i for i, t in enumerate(vocabulary)}
        settings["added_tokens"] = []
        file = str(tmp_path / "small.json")
        open(file, "w").write(json.dumps(settings))
    else:
        file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(file)
    rows = [*enumerate(TEXTS), (0, TEXTS[0]), (None, "no id")]
    docs = spark.createDataFrame([(*x, 1, "y") for x in rows], "doc_id long, text string, ids int, decoded string")
    found = encode_documents(docs.coalesce(1), file).collect()
    for row, (doc_id, text) in zip(found, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.doc_id == doc_id and np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), file).collect() == []


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="plain BPE"):
        AutomatonTokenizer(json.dumps({"model": {"type": "WordPiece"}}))
