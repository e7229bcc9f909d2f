"""Small input tables for tests. All clicks, scores and malformed lines are synthetic."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from clickloom.sources.tables import CODES, SCHEMAS

MODELS = ["alder", "birch", "cedar", "elm", "fir", "gorse"]
ACTIVE_MODELS = MODELS[:3]
SPECIAL_CHARS_NAME = "Al.der `2`/ü"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

CLICK_FILES = {
    "inbox/a.csv": [
        "click_id,ip,app,device,os,channel,click_time",
        "0,7,1,1,1,1,2024-03-02 04:00:00",
        "9001, 4294967295 ,65535,,0,007,2024-02-29 23:59:59\r",
        "9002,4294967296,1,1,1,1,2024-03-02 04:00:00",
        "9003,1,65536,1,1,1,2024-03-02 04:00:00",
        "9004,1,-1,1,1,1,2024-03-02 04:00:00",
        "9005,1,١,1,1,1,2024-03-02 04:00:00",
        "1234567890123456789,1,1,1,1,1,2024-03-02 04:00:00",
        ",1,1,1,1,1,2024-03-02 04:00:00",
        "9006,1,1,1,1,1,2023-02-29 04:00:00",
        "9007,1,1,1,1,1,2024-03-02 24:00:00",
        "9008,1,1,1,1,1,2024-03-02 04:00:60",
        "9009,1,1,1,1,1,2024-03-02T04:00:00",
        "9010,1,1,1,1,1,",
        "9011,1,1",
        "9012,\t1,1,1,1,1,2024-03-02 04:00:00",
        "",
        " \r",
        "click_id,ip,app,device,os,channel,click_time",
        "9013,1,1,1,1,1,2024-03-02 04:00:00",
        "9013,2,2,2,2,2,2024-03-02 05:00:00",
    ],
    "inbox/b +1.csv": [
        "agent, click_time ,channel,os,device,app,ip,click_id,ip\r",
        "phone,2024-03-02 06:00:00,5,4,3,2,1,9001,other\r",
        *[f",2024-03-02 06:00:00,5,4,3,2,{n},{9100 + n % 7}," for n in range(40)],
    ],
    "inbox/no_channel.csv": ["click_id,ip,app,device,os,click_time", "1,1,1,1,1,never"],
}

FEATURE_SPECS = [
    ("load", "count", ["ip", "day", "hour"], "channel"),
    ("LOAD", "uniq", ["os", "ip"], "app"),
    ("app", "uniq", ["ip", "os", "ip"], "app"),
    ("own key", "uniq", ["ip", "app"], "app"),
    ("reach.by `app`", "uniq", ["app"], "ip"),
    ("no value", "mean", ["ip"], None),
    ("key mean", "mean", ["ip", "app"], "app"),
    ("address spread", "var", ["app"], "ip"),
    ("lean", "skew", ["ip"], "os"),
    ("share", "freq", ["ip", "channel"], None),
    ("earlier", "before", ["hour"], None),
    ("later", "after", ["ip", "app"], "os"),
    ("wait", "next", ["ip", "app", "device", "os"], None),
    ("pause", "prev", ["channel"], None),
]


def write_table(name, pdf, path):
    """Write a pandas DataFrame as Parquet with the declared schema of the table ``name``."""
    columns = [column.split(" ") for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    table = pa.Table.from_pandas(pdf, schema, preserve_index=False)
    pq.write_table(table.replace_schema_metadata(), path)


def write_tables(tables, folder):
    """Write each table to ``folder`` as Parquet and return the folder path."""
    Path(folder).mkdir(exist_ok=True)
    for name, pdf in tables.items():
        write_table(name, pdf, Path(folder) / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables():
    """Build all tables with nulls, late clicks, tied scores and a third of the clicks identical."""
    rng = np.random.default_rng(1)
    train, valid, test = (_make_edge_case_clicks(rng, size) for size in (300, 90, 80))
    test_scores = _scores(rng, test, [*MODELS, SPECIAL_CHARS_NAME], nulls=0.03)
    test_scores.loc[test_scores.model == "fir", "score"] = 0.25
    valid_scores = _scores(rng, valid, [*MODELS, "blank"], nulls=0.03)
    valid_scores.loc[valid_scores.model == "blank", "score"] = None
    prior = _scores(rng, test, ["cedar"], nulls=0.3).drop(columns="model")
    click_lines = _make_lines_table(
        CLICK_FILES | {"inbox/no_header.csv": [None, "1,2", None]}
    )
    return {
        "train_clicks": train,
        "valid_clicks": valid,
        "test_clicks": test.drop(columns="is_attributed"),
        "valid_scores": valid_scores,
        "test_scores": test_scores,
        "prior_submission": prior,
        "click_lines": pd.concat([click_lines, click_lines.head(4)]),
        "score_lines": _make_lines_table(make_score_file_lines(len(valid))),
        "base_models": _make_base_models(),
        "feature_specs": _make_specs_table(FEATURE_SPECS),
    }


def make_learnable_tables():
    """Build tables where the install rate depends on the app and is higher for low-volume IPs."""
    rng = np.random.default_rng(2)
    sizes = {"2024-02-27": 4000, "2024-02-29": 1200, "2024-03-02": 300}
    train, valid, test = (
        _make_learnable_clicks(rng, size, day) for day, size in sizes.items()
    )
    prior = _scores(rng, test, ["cedar"], nulls=0.05).drop(columns="model")
    candidates = [
        ("address load", "count", ["ip"], "channel"),
        ("nothing", "mean", ["os"], None),
    ]
    return {
        "train_clicks": train,
        "valid_clicks": valid,
        "test_clicks": test.drop(columns="is_attributed"),
        "valid_scores": _scores(rng, valid, MODELS[:4], nulls=0.01),
        "test_scores": _scores(rng, test, MODELS[:4], nulls=0.01),
        "prior_submission": prior,
        "base_models": _make_base_models(),
        "feature_specs": _make_specs_table(candidates),
    }


def make_random_specs(seed, size):
    """Build feature specs with random operations and grouping keys, most including ``ip``."""
    rng = np.random.default_rng(seed)
    ops = "count uniq uniq mean var skew freq before after next prev".split()
    columns = ["ip", "app", "os", "channel", "day"]
    rows = []
    for i in range(size):
        keys = [*rng.choice(columns, rng.integers(3)), "ip" if i % 4 else "device"]
        rows.append((f"f{i}", rng.choice(ops), keys, rng.choice(columns)))
    return _make_specs_table(rows)


def make_score_file_lines(validation_size):
    """Return the lines of each input score file, including deliberately malformed ones."""
    keyless = ["0.5", " 3e-05\r", "1", "1.5", "nan", "-0.25", "0,5", ".5", "1E-1"]
    keyless += [f"0.{n}" for n in range(validation_size - len(keyless))]
    keyed = [
        "1,0.5",
        "1, 5e-1 ",
        "2,0.5",
        "2,0.25",
        "3,n/a",
        "3,",
        "4,0.5",
        "4,nan",
        "05,1",
    ]
    return {
        "val/alder.csv": [
            "is_attributed",
            *keyless[:20],
            "",
            "is_attributed",
            *keyless[20:],
        ],
        "val/birch.csv": ["is_attributed", *keyless[:-1]],
        "pred/alder.csv": [
            "click_id,is_attributed",
            *keyed,
            "6.0,0.5",
            ",0.5",
            "7,0,5",
            " ",
        ],
        "pred/birch.csv": ["click_id,is_attributed\r", *["8,0.125\r"] * 30],
        "pred/stray.csv": ["click_id,is_attributed", "9,0.5"],
    }


def _make_edge_case_clicks(rng, size):
    start = np.datetime64("2024-02-28T03:00:00")
    clicks = pd.DataFrame(
        {
            "ip": rng.choice([0, 5, 5, 5, 6, 4294967295, *range(100, 110)], size),
            **{code: rng.choice([0, 1, 1, 2, 300, 65535], size) for code in CODES},
            "click_time": start
            + rng.integers(0, 200, size) * np.timedelta64(1301, "s"),
        }
    )
    clicks = _with_nulls(rng, clicks, 0.06)
    clicks.loc[rng.random(size) < 1 / 3] = [
        5,
        1,
        1,
        1,
        None,
        start + np.timedelta64(1, "D"),
    ]
    return _with_ids_and_labels(rng, clicks, rng.random(size) < 0.3).sample(
        frac=1, random_state=0
    )


def _make_learnable_clicks(rng, size, day):
    is_hot_ip = rng.random(size) < 0.6
    seconds = np.sort(rng.integers(0, 86_400, size)) * np.timedelta64(1, "s")
    clicks = pd.DataFrame(
        {
            "ip": np.where(
                is_hot_ip, rng.integers(0, 3, size), rng.integers(10, 10**9, size)
            ),
            **{code: rng.integers(0, 3, size) for code in CODES},
            "click_time": np.datetime64(day) + seconds,
        }
    )
    installs = rng.random(size) < np.where(is_hot_ip, 0.01, 0.2) * np.where(
        clicks.app == 0, 2, 1
    )
    clicks.loc[0, list(CODES)] = size
    return _with_ids_and_labels(rng, _with_nulls(rng, clicks, 0.005), installs)


def _with_nulls(rng, clicks, null_rate):
    for column in ("ip", *CODES):
        clicks[column] = (
            clicks[column].astype("Int64").mask(rng.random(len(clicks)) < null_rate)
        )
    return clicks


def _with_ids_and_labels(rng, clicks, installs):
    ids = np.concatenate([[0], rng.integers(1, 4, len(clicks) - 1).cumsum()])
    return clicks.assign(click_id=ids, is_attributed=installs.astype(int))


def _scores(rng, clicks, models, nulls):
    """Generate noisy scores with a few missing clicks and one unknown ID; cedar has many ties."""
    parts = []
    for model in models:
        signal = 1.2 * clicks.is_attributed.to_numpy() + rng.normal(
            -0.5, 1, len(clicks)
        )
        score = (1 / (1 + np.exp(-signal))).round(1 if model == "cedar" else 6)
        part = pd.DataFrame(
            {"click_id": [*clicks.click_id, 10**6], "score": [*score, 1.0]}
        )
        part["score"] = part.score.mask(rng.random(len(part)) < nulls)
        parts.append(part.assign(model=model)[rng.random(len(part)) > 0.02])
    return pd.concat(parts, ignore_index=True)


def _make_base_models():
    names = pd.Series([*MODELS, "unscored"])
    return pd.DataFrame(
        {
            "model": names,
            "description": [" padded ", None, "naïve", "", "", "", ""],
            "val_path": "val/" + names + ".csv",
            "test_path": [
                "pred/alder.csv",
                "pred/birch.csv",
                "pred/birch.csv",
                *[None] * 4,
            ],
            "lb_score": [0.8, 0.9, 0.9, None, 0.5, 0.5, 0.99],
            "active": names.isin(ACTIVE_MODELS),
        }
    )


def _make_specs_table(rows):
    return pd.DataFrame(rows, columns=["feature", "op", "group_cols", "value_col"])


def _make_lines_table(files):
    rows = [(name, *line) for name, lines in files.items() for line in enumerate(lines)]
    return pd.DataFrame(rows, columns=["file_name", "line_no", "line"])
