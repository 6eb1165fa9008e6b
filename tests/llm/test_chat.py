"""Tests for chat log replay and formatting. All conversations are synthetic."""

from pyspark.sql.functions import col

from cellframe.llm import chat
from cellframe.operators import skew
from tests.llm.corpus import edge_case_texts
from tests.support import create_df, get_executed_plan

EVENT_SCHEMA = "conv_id long, seq long, turn long, message_id int, kind string, role string, text string"


def log(spark, rows):
    return (
        create_df(spark, rows, EVENT_SCHEMA)
        .selectExpr("*", "1 AS page", "2 AS event")
        .repartition(3)
    )


def parse_pages(pages_df):
    formatted = col("formatted")
    return pages_df.orderBy("conv_id", "page").select(
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_loss_text(formatted, col("loss_spans")).alias("trained"),
        "formatted",
    )


def test_applies_deltas_edits_and_regenerations(spark, rng):
    steps = [
        (0, "create", "user", "Helo"),
        (1, "create", "assistant", None),
        (1, "delta", None, "Go "),
        (0, "edit", None, "Hello"),
        (1, "delta", None, "away"),
        (1, "regenerate", None, ""),
        (1, "delta", None, "Hi"),
        (2, "create", "user", "oops"),
        (1, "delta", None, "!"),
        (1, "delta", None, "!"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (1, "typing", None, "noise"),
        (1, None, None, "noise"),
    ]
    events = [(1, seq, turn, 0, *rest) for seq, (turn, *rest) in enumerate(steps)] * 2
    pages_df = chat.format_conversations(log(spark, rng.sample(events, len(events))))
    expected_text = "### user: Hello</turn>\n### assistant: Hi!!</turn>\n"
    assert pages_df.collect() == [
        (1, 0, 2, expected_text, [(expected_text.index("Hi!!"), 4)])
    ]


def test_round_trip_preserves_control_strings(spark, rng):
    fragments = [*"#\\\nhbec😀", "###", "</turn>", "</turn", ": ", "### user: "]

    def adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (rng.choice(["assistant", adversarial_text()]), adversarial_text())
        for _ in range(400)
    ]
    turns += [(None, None), *(("assistant", text) for text in edge_case_texts())]
    events = [
        (1, n, n, 0, "create", role, text) for n, (role, text) in enumerate(turns)
    ]
    pages = parse_pages(
        chat.format_conversations(log(spark, events), page_turns=64)
    ).collect()
    assert len(pages) == 7
    expected_turns = [(role or "", text or "") for role, text in turns]
    assert [turn for page in pages for turn in page.turns] == expected_turns
    expected_loss_text = "".join(
        text for role, text in expected_turns if role == "assistant"
    )
    assert "".join(page.trained for page in pages) == expected_loss_text
    assert sum(page.formatted.count("###") for page in pages) == len(turns)


def test_orders_ties_and_nulls_deterministically(spark):
    events = [
        (None, 1, 0, 2, "create", "user", "second"),
        (None, 1, 0, 1, "delta", "user", "b"),
        (None, 1, 0, 1, "delta", "user", "a"),
        (None, None, 0, 1, "delta", "user", "0"),
        (None, 5, None, None, "create", "system", "first"),
    ]
    pages = parse_pages(chat.format_conversations(log(spark, events))).collect()
    assert [turn.text for page in pages for turn in page.turns] == [
        "first",
        "0ab",
        "second",
    ]


def replayed(events):
    """Return the expected final messages by replaying the events sequentially in Python."""

    def sort_key(event):
        _, seq, _, _, kind, role, text = event
        return [(field is not None, field) for field in (seq, kind, text, role)]

    roles, texts = {}, {}
    for conv_id, _, turn, message_id, kind, role, text in sorted(
        set(events), key=sort_key
    ):
        key = conv_id, turn, message_id
        roles[key] = roles.get(key) if role is None else role
        if kind != "delta":
            texts[key] = None if kind == "delete" else text or ""
        elif texts.setdefault(key, "") is not None:
            texts[key] += text or ""
    return {(*key, roles[key], text) for key, text in texts.items() if text is not None}


def test_replay_matches_reference_with_and_without_compaction(spark, rng, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_EVERY", 1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    field_choices = (
        [None, *range(80)],
        [None, *range(6)],
        [None, 0, 300],
        [None, 1],
        [*chat.EVENT_KINDS, *["delta"] * 5],
        [None, None, None, "user", "assistant"],
        [None, "", *"abc"],
    )
    events = [tuple(map(rng.choice, field_choices)) for _ in range(3000)]
    full_log_df = log(spark, events + events[:500])
    for log_df in (full_log_df, chat.compact_log(full_log_df)):
        assert set(chat.replay_events(log_df).drop("page").collect()) == replayed(
            events
        )


def test_compacts_skewed_history_before_shuffle(spark):
    events = [
        (1, 0, 0, 0, "create", "assistant", ""),
        (2, 0, 0, 0, "create", "user", "calm"),
    ]
    events += [
        (1, n, 0, 0, "delta" if n % 4 else "edit", None, "x") for n in range(1, 20_000)
    ]
    compacted_df = chat.compact_log(log(spark, events))
    assert compacted_df.count() == 6
    messages_df = chat.replay_events(compacted_df).select("role", "text")
    assert sorted(messages_df.collect()) == [("assistant", "xxxx"), ("user", "calm")]


def test_plan_has_single_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(
        chat.format_conversations(
            create_df(spark, [(1, 0, 0, 0, "edit", "", "")], EVENT_SCHEMA)
        )
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_empty_log(spark):
    assert chat.format_conversations(log(spark, [])).collect() == []
    assert chat.compact_log(log(spark, [])).collect() == []
