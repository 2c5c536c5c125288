import os
import random
import struct
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers

from postlake.llm.queries import TOKENIZER_FILE, stored_token_ids
from postlake.llm.token_store import TextEncoder, read_token_store, write_token_store
from postlake.sources.files import resolve_hadoop_path
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    read_table_rows,
)

# Fragments that normalization composes, reorders, expands or treats as whitespace, plus the tokenizer's special tokens.
_EDGE_CASE_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0 e'sİΣẞཱི̣́̈́가Åשּׁ",
    "<|endoftext|>",
    "'ll",
]


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_on_arbitrary_text(name):
    encoder = TextEncoder(Path(get_tokenizer_path(name)).read_text())
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.text()
            | st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    check()


@pytest.mark.parametrize(
    "change",
    ["nothing", "two slots", "keep case", "add a word", "split at spaces only"],
)
def test_encoder_matches_tokenizer_on_uppercase_diacritics_and_punctuation(
    change, monkeypatch
):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    if change == "two slots":
        monkeypatch.setattr("postlake.llm.token_store._SLOT_BITS", 1)
    elif change == "keep case":
        tokenizer.normalizer = normalizers.NFC()
    elif change == "add a word":
        tokenizer.add_tokens([AddedToken("Ja.", normalized=False)])
    elif change == "split at spaces only":
        tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    encoder = TextEncoder(tokenizer.to_str())
    rng = random.Random(3)
    fragments = [*"aaezJZéßÿÉ÷\u030c.,!?'1    \n", "Ja.", "<|ENDOFTEXT|>"]

    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = list(zip(random.Random(1).sample(range(-50, 50), 30), EDGE_CASE_TEXTS * 3))
    rows += [rows[3], (rows[4][0], "another text"), (None, "no id")]
    write_token_store(
        make_documents_df(spark, rows), str(tmp_path), get_tokenizer_path(), end_id=7
    )

    stored_rows = sorted(
        read_token_store(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7])
        for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in stored_rows], expected)
    assert [row.start for row in stored_rows] == list(
        accumulate((len(row.ids) for row in stored_rows[:-1]), initial=0)
    )
    files = sorted(tmp_path.glob("ids/*.orc"))
    file_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1
    assert (
        file_doc_ids
        == [row.doc_id for row in stored_rows]
        == [*sorted(doc_id for doc_id, _ in rows[:-1]), None]
    )


def test_point_lookup_uses_orc_stripes_and_indexes(spark, tmp_path, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "1"})
    rng = random.Random(2)
    rows = [(2 * i, " ".join(generate_words(rng, 20))) for i in range(12_000)]
    write_token_store(
        make_documents_df(spark, rows),
        str(tmp_path),
        get_tokenizer_path(),
        end_id=2,
        stripe_bytes=2**18,
    )

    (file,) = tmp_path.glob("ids/*.orc")
    orc_file = spark._jvm.org.apache.orc.OrcFile
    options = orc_file.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file.createReader(resolve_hadoop_path(spark, str(file))[1], options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().toString())
        for stream in footer.getStreamsList()
    }
    assert len(reader.getStripes()) > 1 and reader.getRowIndexStride() == 1000
    assert {(1, "ROW_INDEX"), (1, "BLOOM_FILTER_UTF8")} <= streams
    assert footer.getColumns(6).getKind().toString() == "DIRECT_V2"

    set_conf({"spark.sql.adaptive.enabled": "false"})
    for doc_id, expected_count, max_rows_read in ((9_000, 1, 1000), (9_001, 0, 0)):
        lookup_df = read_token_store(spark, str(tmp_path)).filter(f"doc_id = {doc_id}")
        assert len(lookup_df.collect()) == expected_count
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= max_rows_read


def test_empty_input_writes_empty_store_and_overwrite_raises(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, []), str(tmp_path), get_tokenizer_path(), end_id=2
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            make_documents_df(spark, [(1, "a")]),
            str(tmp_path),
            get_tokenizer_path(),
            end_id=2,
        )


def test_query_matches_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_table_rows(data_dir, "documents", "doc_id", "text")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_same_rows(stored_token_ids(spark, data_dir), expected)
