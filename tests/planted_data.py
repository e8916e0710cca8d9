"""Synthetic source tables in which a few known features determine the conversion probability."""

from __future__ import annotations

from random import Random


def generate_tables_with_signal(
    clicks: int = 3000, seed: int = 3
) -> dict[str, list[dict]]:
    """Generate tables where connection type 1 and position type 5 increase the conversion probability.

    The LIBSVM samples encode these two features at indexes 7 and 900.
    """
    rng = Random(seed)

    def make_click(day: int) -> dict:
        return {
            "clickTime": day * 10000 + rng.randrange(24) * 100 + rng.randrange(60),
            "creativeID": rng.choice([None, 1, 2, 3]),
            "userID": rng.choice([None, 0, rng.randrange(50)]),
            "positionID": rng.randrange(6),
            "connectionType": rng.choice([None, 0, 1, 2, 3]),
        }

    def make_labelled_click(index: int) -> dict:
        row = make_click(17 + 9 * index // clicks)
        conversion_prob = (
            0.03 + 0.5 * (row["connectionType"] == 1) + 0.35 * (row["positionID"] == 5)
        )
        return {**row, "label": int(rng.random() < conversion_prob)}

    def make_libsvm_sample(file_name: str, row: dict) -> dict:
        entries = [
            f"0:{rng.random():.2f}",
            "7:1" * (row["connectionType"] == 1),
            "900:1" * (row["positionID"] == 5),
        ]
        return {
            **row,
            "file_name": file_name,
            "line": " ".join([str(row["label"]), *entries]),
        }

    train = [make_labelled_click(index) for index in range(clicks)]
    test = [
        {**make_click(26), "label": -1, "instanceID": 1000 - index % 150}
        for index in range(200)
    ]
    invalid_samples = [
        {"file_name": "train", "clickTime": 170000, "line": "1 7:nan"},
        {"file_name": "test", "clickTime": 260000, "line": "", "instanceID": 1000},
        {"file_name": "test", "clickTime": 260000, "line": "-1 7:1"},
    ]
    return {
        "train_clicks": train,
        "test_clicks": test,
        "user_profiles": [
            {"userID": user, "age": 20 + user, "gender": user % 3} for user in range(40)
        ],
        "ad_creatives": [
            {"creativeID": creative, "appID": creative * 11} for creative in (1, 2)
        ],
        "ad_positions": [
            {"positionID": position, "positionType": position} for position in range(6)
        ],
        "libsvm_samples": [
            *invalid_samples,
            *(make_libsvm_sample("train", row) for row in train),
            *(make_libsvm_sample("test", row) for row in test),
        ],
    }
