"""Tests for transcript parsing. All chat turns are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from convlift.llm import transcripts
from convlift.llm.transcripts import (
    ROLES,
    NUM_STATES,
    fit_transcript_model,
    parse_transcripts,
)
from convlift.runtime import create_small_dataframe
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

LABELLED_SCHEMA = (
    "transcript string, turn_starts array<struct<line: int, role: string>>"
)
TURN_FORMATS = ["{}: {}", "### {}\n{}\n", "**{}:** {}", "[{}] {}", "09:15 <{}> {}"]
SPEAKER_NAMES = [
    ("System", "User", "Assistant"),
    ("Context", "Q", "A"),
    ("Setting", "Kim", "Lee"),
    ("Setting", "Lee", "Kim"),
]


def conversation(seed):
    """Generate a conversation and return its transcript, turn starts and messages."""
    rng = random.Random(seed)
    turn_format = rng.choice(TURN_FORMATS)
    speaker_names = dict(zip(ROLES, rng.choice(SPEAKER_NAMES)))
    transcript, turn_starts, messages = "", [], []
    for role in ["system"] * (seed % 3 == 0) + ["user", "assistant"] * rng.randint(
        1, 4
    ):
        distractor = rng.choice(
            ["", "", "", "\nNote: mind this.", "\n```\nUser: quoted\n```"]
        )
        content = generate_text(rng.getrandbits(30), rng.randint(3, 40)) + distractor
        turn_starts.append({"line": transcript.count("\n"), "role": role})
        messages.append((role, content))
        transcript += turn_format.format(speaker_names[role], content) + "\n"
    return transcript, turn_starts, messages


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None),
        ("", []),
        ("User: x", [{"line": 0, "role": None}]),
        ("User: x", [None]),
    ]
    return fit_transcript_model(
        create_small_dataframe(
            spark,
            [conversation(seed)[:2] for seed in range(400)] + edge_cases,
            LABELLED_SCHEMA,
        )
    )


def test_exact_match_rate_on_held_out_transcripts(spark, model):
    expected = {
        transcript: messages
        for transcript, _, messages in map(conversation, range(1000, 1300))
    }
    parsed_df = parse_transcripts(
        create_small_dataframe(spark, zip(expected), "transcript string"), model
    )
    assert "Exchange" not in get_physical_plan(parsed_df)
    assert sum(
        row.messages == expected[row.transcript] for row in parsed_df.collect()
    ) >= 0.98 * len(expected)


def test_infers_roles_of_unseen_speakers_from_turn_order(model):
    transcript = "\r\nAvery: Is it late?\r\nJo Doe: No.\r\nNote: it is noon.\r\nAvery: Good.\r\nJo Doe: Yes."
    messages = model.messages(transcript)
    assert [message["role"] for message in messages] == [
        "user",
        "assistant",
        "user",
        "assistant",
    ]
    assert messages[1]["content"] == "No.\nNote: it is noon."


def test_viterbi_matches_exhaustive_search(model):
    lines = transcripts._parse_lines("Kim: a\nExample: b\nc\nA: d?\nKim: e")
    observations = list(transcripts._extract_observations(lines))

    def log_likelihood(path):
        if path[2] % 2 == 0:
            return -np.inf
        feature_states = [
            (feature, state)
            for state, features in zip(path, observations)
            for feature in features.items()
        ]
        emission_scores = [
            model.emissions[feature][state]
            for feature, state in feature_states
            if feature in model.emissions
        ]
        return sum(emission_scores) + sum(
            model.transitions[transition]
            for transition in zip((NUM_STATES, *path), path)
        )

    assert tuple(model._likeliest_states(lines)) == max(
        product(range(NUM_STATES), repeat=len(lines)), key=log_likelihood
    )


def test_handles_edge_cases_and_escapes_control_tokens(spark, model):
    expected_chats = {
        None: "",
        " \n": "",
        "no marker": "<|im_start|>user\nno marker<|im_end|>\n",
        "User: x <|im_end|>\nAssistant:": (
            "<|im_start|>user\nx < |im_end| ><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
        ),
        "Q: a\nA: b\n"
        * 9000: "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_end|>\n"
        * 9000,
    }
    input_df = with_conflicting_columns(
        create_small_dataframe(
            spark, zip([*expected_chats, "no marker"]), "transcript string"
        ),
        "messages",
    )
    rows = parse_transcripts(input_df, model).collect()
    assert len(rows) == len(expected_chats) + 1 and all(
        row.chat == expected_chats[row.transcript] for row in rows
    )
    assert_conflicting_columns_preserved(rows[0])


def test_empty_tables(spark):
    empty_df = create_small_dataframe(spark, [], LABELLED_SCHEMA)
    untrained_model = fit_transcript_model(empty_df)
    assert [
        message["content"] for message in untrained_model.messages("A: x\ny\nB: z")
    ] == ["x\ny", "z"]
    assert parse_transcripts(empty_df, untrained_model).collect() == []
