"""Small source tables full of edge cases. All rows and malformed lines are synthetic."""

from __future__ import annotations

from random import Random

NAN, INF = float("nan"), float("inf")

HOT_USER = 7
USERS = [HOT_USER] * 6 + [
    None,
    None,
    0,
    1,
    2,
    3,
    -5,
    4194303,
    4194304,
    2**40 + 1,
    2**62 + 1,
    99,
]
CREATIVES = [None, 1, 1, 1, 2, 3, 4, -1, 8191, 8192, 2**33, 77]
POSITIONS = [None, 0, 5, 5, 5, 6, -2, 7654, 7655, 2**35, 88]
APPS = [None, 10, 10, 11, 12, -3, 2**19, 2**34]
TIMES = [
    *(-(2**31), -10001, -1, 0, 1, 10, 99, 100, 101, 200, 9599, 59999, 60000),
    *(
        170000,
        170001,
        170030,
        170059,
        170060,
        170100,
        170101,
        172359,
        172400,
        180000,
        180010,
        180100,
        229999,
    ),
    *(
        262359,
        269999,
        270000,
        270001,
        280000,
        302359,
        310000,
        312399,
        312400,
        999999,
        2**31 - 1,
    ),
]
CODES = [None, -1, 0, 0, 1, 1, 2, 3, 5, 10]
MODELS = [
    "squared_trees",
    "squared_trees",
    "network",
    "Network",
    "",
    " padded ",
    "a/b=c%20",
    "007",
    "模型",
    "_hidden",
]
SCORES = [
    None,
    NAN,
    INF,
    -INF,
    -0.0,
    0.0,
    1e-300,
    -0.2,
    0.25,
    0.5,
    0.6,
    0.6000000000000001,
    1.0,
    1.7,
]

SAMPLE_LINES = [
    *(
        "1",
        "0 ",
        "\t1\t3:1\t",
        "  0   0:.5  999:5.",
        "1 007:1e2 8:-1E-3",
        "0 1:0 2:+0.0",
        "0.99 4:1",
        "-1 2:1",
    ),
    *("1 1000:1", "1 5:1 5:2", "1 6:1 5:1", "1 -1:1", "1 +1:1", "1 1.0:1", "1 ３:1"),
    *("1 99999999999999999999:1", "1 4294967297:1", "0 000000000000000000012:1e-999"),
    *(
        "1 3:nan",
        "1 3:inf",
        "1 3:1e999",
        "1 3:-1e999 4:1",
        "1e999 3:1",
        "1 3:1d",
        "1 3:0x1p3",
        "1 3:.",
        "1 3:1e",
    ),
    *("", "   ", "1 3:", "1 :3", "1 3", "3:1", "1 3:1:2", "1 3:1\r"),
    "0 " + " ".join(f"{index}:1" for index in range(1000)),
]

CLICK_FILES = {
    "plain.csv": [
        "label,clickTime,conversionTime,creativeID,userID,positionID,connectionType,telecomsOperator",
        *(
            "0,30002,,5,6,7,1,2",
            "0,30002,,5,6,7,1,2",
            "",
            " \r",
            ",,,,,,,",
            "1,2",
            "1,2,3,4,5,6,7,8,9",
        ),
        "+1, -2 ,00000000000000000000003,9223372036854775807,-9223372036854775808,0,0,0\r",
        *("1,2147483648,,1,1,1,1,1", "1,2,,9223372036854775808,1,1,1,1"),
        *(
            "1.0,2,,1,1,1,1,1",
            "1,\t2,,1,1,1,1,1",
            '"1",2,,1,1,1,1,1',
            "1,２,,1,1,1,1,1",
        ),
        "label,clickTime,conversionTime,creativeID,userID,positionID,connectionType,telecomsOperator",
        "1,2,,1,1,1,1," + " " * 20000 + "1",
    ],
    "reordered.csv": [
        " userID ,note,label,label,LABEL\r",
        "5,any text,1,x,y\r",
        "5,,z,1,1",
        "-,,1,1,1",
    ],
    "blank_header.csv": ["", "1", "1,2"],
    "header_only.csv": ["label"],
    "ignored.CSV": ["label", "1"],
    "samples.tsv": [
        *(
            "\t".join(["1"] * 13),
            "\t".join([" .5 ", "5.", "-1e3", *[""] * 9, "+2\r"]),
            "",
            " \r ",
            "\t",
            "\t" * 12,
        ),
        *("\t".join(["1"] * 12), "\t".join(["1"] * 14)),
        *(
            "\t".join([*["1"] * 12, bad])
            for bad in ("nan", "Infinity", "1e999", "1f", "1 2", "0x10", ".")
        ),
    ],
}

USER_FILES = {
    "good.csv": [
        "age,userID,备注\r".encode("gbk"),
        *(
            b"30,1,",
            "31,2,新用户".encode("gbk"),
            "三十,3,".encode("gbk"),
            "３０,4,".encode("gbk"),
            "30，5，".encode("gbk"),
        ),
        *(b"30,6,\xd0", b"\xff", b"", b" \r", b"30,7,\x81\x5c"),
    ],
    "bad_header.csv": [b"age,\xd0", b"1,2", b""],
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all source tables with duplicate and null keys, a hot user, invalid timestamps and malformed lines."""
    rng = Random(seed)

    def generate_rows(count: int, **choices: list) -> list[dict]:
        row_ids = [-(2**62), 2**62, *rng.sample(range(-500, 5000), count - 2)]
        rng.shuffle(row_ids)
        return [
            {
                "row_id": row_id,
                **{name: rng.choice(values) for name, values in choices.items()},
            }
            for row_id in row_ids
        ]

    def interleave_lines(files: dict[str, list], column: str) -> list[dict]:
        line_keys = sorted(
            (index, name)
            for name, lines in files.items()
            for index in range(len(lines))
        )
        return [
            {"file_name": name, column: files[name][index]} for index, name in line_keys
        ]

    click_choices = {
        "clickTime": TIMES,
        "creativeID": CREATIVES,
        "userID": USERS,
        "positionID": POSITIONS,
    }
    click_choices |= {"connectionType": CODES, "telecomsOperator": CODES}
    ad_choices = {"adID": USERS, "camgaignID": USERS, "advertiserID": CODES}
    regions = [None, -1, 0, 3401, 9999]
    user_choices = dict.fromkeys(
        ("gender", "education", "marriageStatus", "haveBaby"), CODES
    )
    return {
        "train_clicks": generate_rows(
            400, label=[0, 0, 1], conversionTime=[None, *TIMES], **click_choices
        ),
        "test_clicks": generate_rows(
            120, instanceID=list(range(-3, 80)), label=[-1, -1, None], **click_choices
        ),
        "user_profiles": generate_rows(
            30,
            userID=USERS[:-1],
            age=[None, None, -1, 0, 35, 80, 81],
            hometown=regions,
            residence=regions,
            **user_choices,
        ),
        "ad_creatives": generate_rows(
            25, creativeID=CREATIVES[:-1], appID=APPS, appPlatform=CODES, **ad_choices
        ),
        "ad_positions": generate_rows(
            20, positionID=POSITIONS[:-1], sitesetID=CODES, positionType=CODES
        ),
        "app_categories": generate_rows(
            14, appID=APPS[:-1], appCategory=[None, -103, -2, 0, 2, 199, 503, 612]
        ),
        "user_installedapps": generate_rows(12, userID=USERS[5:], appID=[*APPS, 55]),
        "user_app_actions": generate_rows(
            70, userID=USERS, appID=[*APPS, 55], installTime=[None, None, *TIMES[10:]]
        ),
        "scored_clicks": generate_rows(
            400,
            model_name=MODELS,
            instanceID=[-1, *range(12), 2**62],
            label=[None, -1, 0, 0, 1, 1, 2],
            clickTime=[-1, 100009, 100109, 110000],
            positionID=POSITIONS,
            prob=SCORES,
            class_scores=[
                None,
                [],
                [0.3],
                [0.9, 0.1],
                [0.1, None],
                [0.1, NAN],
                [0.0, INF],
                [0.5, -1.0, 0.5],
            ],
        )
        + [
            {
                "row_id": 6000,
                "model_name": "unusable",
                "instanceID": 1,
                "clickTime": 100000,
            }
        ],
        "libsvm_samples": generate_rows(
            300,
            file_name=["train", "train", "train", "test", "Train", "a/b"],
            instanceID=[None, 1, 2],
            clickTime=TIMES,
            positionID=POSITIONS,
            line=SAMPLE_LINES + ["0 1:1"] * 20,
        ),
        "delimited_lines": interleave_lines(CLICK_FILES, "line"),
        "user_csv_lines": interleave_lines(USER_FILES, "line_bytes"),
    }
