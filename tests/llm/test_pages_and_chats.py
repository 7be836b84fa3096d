"""WARC bundles and chat formatting: exact round trips on small tables with odd rows."""

import hashlib

from pyspark.sql import functions as F

from linkrank.llm import chat_format, tokens, warc
from linkrank.storage import new_run_folder

PAGES = "page_id bigint, url string, html string, size string"


def test_archives_give_back_every_page(spark):
    long, short = "<p>é😀</p>\r\n\r\n" * 200, "<p>x</p>"
    rows = [(1, "http://a/\r\n", long), (2, None, long), (3, "u", short), (4, "u", short), (5, "u", None), (6, "u", "")]
    rows += [(7, "u", "y" * 3_000_000), (None, "u", long), (2, None, long)]
    index = warc.write_bundles(
        spark.createDataFrame([(*row, "s") for row in rows], PAGES), new_run_folder(spark, "archive-test")
    )
    found = sorted(map(tuple, warc.read_bundles(index).drop("url").collect()), key=str)
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        refers_to = 2 if page_id == 1 else None
        kind = "revisit" if refers_to else "response"
        digest = hashlib.sha1(payload).hexdigest()
        expected.append((page_id, kind, refers_to, len(payload), digest, None if refers_to else bytearray(payload)))
    assert found == sorted(expected, key=str)
    entry = index.filter("page_id = 4").first().asDict()
    assert warc.read_record(entry)["payload"] == short.encode()


def test_addresses_of_object_stores():
    system, path = warc.located("s3a://bucket/pages/part.warc.zst?region=eu-west-1")
    assert (system.type_name, path) == ("s3", "bucket/pages/part.warc.zst")


def test_no_pages(spark):
    index = warc.write_bundles(spark.createDataFrame([], PAGES), new_run_folder(spark, "archive-test"))
    assert warc.read_bundles(index).count() == 0


def test_layouts_become_the_same_turns(spark):
    # Made-up chats; the texts imitate markers and escapes.
    asked, answered = "\\ &lt; </turn>\n<turn user>", "&amp;lt; > ### 😀"
    pairs = "prompt string, response string, instruction string, output string, input string"
    schema = f"id int, {pairs}, messages array<struct<role:string,content:string>>"
    none = [None] * 5
    rows = [
        (1, asked, answered, None, None, None, None),
        (2, None, None, asked, answered, None, None),
        (3, *none, [("user", asked), ("assistant", answered)]),
        (4, *none, [("human", asked), ("gpt", answered)]),
        (5, asked, None, None, None, None, None),
        (6, *none, []),
        (7, *none, [(None, None)]),
    ]
    formatted = chat_format.format_chats(spark.createDataFrame(rows, schema), "id")
    turns, loss = chat_format.read_turns(F.col("formatted")), chat_format.read_loss_text(F.col("formatted"), F.col("loss_spans"))
    found = {row.id: row for row in formatted.select("id", "layout", turns.alias("turns"), loss.alias("loss")).collect()}
    for i in range(1, 5):
        assert found[i].turns == [("user", asked), ("assistant", answered)]
        assert found[i].loss == answered
    assert found[5].turns is None and found[5].layout not in {found[i].layout for i in range(1, 5)}
    assert found[6].turns == [] and found[6].loss == ""
    assert found[7].turns == [("", "")]


def test_other_fields_do_not_hide_a_layout(spark):
    # Made-up instruction data with an empty input and a source.
    rows = [(1, "Add.", "3", "", "web", 5), (2, "Add.", "3", "1 and 2", None, None)]
    records = spark.createDataFrame(rows, "id int, instruction string, output string, input string, source string, year int")
    turns = chat_format.format_chats(records, "id").select("id", chat_format.read_turns(F.col("formatted")))
    assert dict(turns.collect()) == {1: [("user", "Add."), ("assistant", "3")], 2: [("user", "Add.\n\n1 and 2"), ("assistant", "3")]}


def test_turn_tables(spark):
    schema = "conv_id bigint, turn bigint, role string, text string, messages string"
    rows = [(1, 1, "assistant", "b", "m"), (1, 0, "user", "a", None), (None, None, None, None, None), (1, 0, "user", "a", None)]
    found = {row.conv_id: row for row in chat_format.formatting_digest(spark.createDataFrame(rows, schema)).collect()}
    assert (found[1].n_turns, found[1].loss_chars) == (3, 1)
    assert found[1].turns_sha256 == hashlib.sha256(b"user\na\nuser\na\nassistant\nb\n").hexdigest()
    assert found[None].n_turns == 1
    assert chat_format.formatting_digest(spark.createDataFrame([], schema)).count() == 0


def test_encoder_agrees_with_the_tokenizer():
    encoder = tokens.Encoder()
    parts = ["'s", "it's", "'LL", " 'll", "we'll", "  ", "\n\n", " \n x", "\t", "naïve", "½²", "<|endoftext|>", "日本", "!?", "\x85", "\xa0a", "'", ""]
    texts = [a + b + c for a in parts for b in parts for c in parts[::3]] + ["word " * 300_000]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == encoder.whole.encode(text, add_special_tokens=False).ids, text[:50]
