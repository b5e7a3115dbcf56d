import base64
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col

from snaphist.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from snaphist.llm.tokenizing import resolve_tokenizer_path, unpack_integers
from snaphist.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    random_text,
    make_documents_df_from_rows,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, resolve_tokenizer_path(RANKS_FILE))


@pytest.fixture(scope="module")
def yardstick():
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def test_ids_and_offsets_match_tiktoken_and_round_trip(spark, codec, yardstick):
    rng = random.Random(8)
    fragments = [
        *"  \n\t\r\x0b\x1c\x85  　aeS1.!'éщ日\U0001f600́",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [*EDGE_CASE_TEXTS, random_text(rng, 400_000), "a" * 5_000, " " * 500]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1_500)
    ]
    actual = collect_by_id(
        codec.round_trip(make_documents_df(spark, texts, "ids", "decoded"))
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        row = actual[doc_id]
        ids = yardstick.encode_ordinary(text)
        assert (unpack_token_ids(row["ids"]), row["n_tokens"], row["decoded"]) == (
            ids,
            len(ids),
            text.encode(),
        )
        assert unpack_token_ids(row["starts"]) == yardstick.decode_with_offsets(ids)[1]
        assert max(unpack_token_ids(row["ends"]), default=0) == len(text)


def test_tokens_of_split_multibyte_character_share_offsets(spark, codec):
    encoded_df = codec.encode(make_documents_df(spark, ["a\U0001f600b"]))
    ids, starts, ends = encoded_df.select(
        *(unpack_integers(col(name)) for name in ("ids", "starts", "ends"))
    ).first()
    assert (starts, ends) == ([0, 1, 1, 2], [1, 2, 2, 3])
    id_lists = [ids[:2], ids[2:], ids, [], [2**32 - 1]]
    rows = [
        *(
            (i, np.array(id_list, "<u4").tobytes())
            for i, id_list in enumerate(id_lists)
        ),
        (5, None),
    ]
    actual = collect_by_id(
        codec.decode(create_small_df(spark, rows, "doc_id long, ids binary"))
    )
    assert [actual[i]["text"] for i in range(6)] == [
        "a�",
        "�b",
        "a\U0001f600b",
        "",
        "�",
        "",
    ]
    assert actual[0]["decoded"] + actual[1]["decoded"] == actual[2]["decoded"]


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, codec):
    encoded_df = codec.encode(
        make_documents_df_from_rows(spark, [(None, "a"), (1, "a"), (1, "a")])
    )
    assert [row.text for row in codec.decode(encoded_df).collect()] == ["a"] * 3
    assert codec.round_trip(make_documents_df(spark, [])).collect() == []
