"""Slow, direct definitions on one machine, to check the distributed results against."""

import csv
import html
import io
import math
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np

from tillroll.sources.tables import EXPORT_HEADERS, LINE_TYPES

_DATE_FORMATS = [
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%d %H:%M",
    "%Y-%m-%d",
    "%m/%d/%Y %H:%M",
    "%d%b%Y:%H:%M:%S",
]


def parse_field(text: str | None, kind: str) -> object:
    """One imported field as a Python value."""
    bare = (text or "").strip(" ")
    if bare in ("", "NA", "N/A", "NULL", "null", "NaN", "nan"):
        return None
    if kind == "bigint":
        whole = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", bare)
        return int(whole[1]) if whole and -(2**63) <= int(whole[1]) < 2**63 else None
    if kind == "double":
        return (
            float(bare)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", bare)
            else None
        )
    if kind == "timestamp_ntz":
        for date_format in _DATE_FORMATS:
            try:
                return datetime.strptime(bare, date_format)
            except ValueError:
                continue
        return None
    return text


def read_csv_records(content: bytes) -> tuple[str, list[list[str]]]:
    """The encoding and the non-empty records of a CSV file, by Python's own reader."""
    try:
        encoding, text = "utf-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin-1", content.decode("latin-1")
    return encoding, [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ]


def parse_csv_lines(content: bytes) -> Iterator[dict]:
    """The typed lines of a CSV file."""
    encoding, records = read_csv_records(content)
    header = [name.strip() for name in records[0]] if records else []
    for number, record in enumerate(records[1:], start=1):
        fields = dict(reversed(list(zip(header, record))))
        yield {"record_no": number, "encoding": encoding} | {
            name: parse_field(fields.get(title), LINE_TYPES[name].simpleString())
            for name, title in EXPORT_HEADERS.items()
        }


def parse_workbook_lines(content: bytes, sheet: str) -> Iterator[dict]:
    """The typed lines of a generated workbook, picked out of its XML by patterns."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    tab = re.search(f'name="{sheet}"[^>]* r:id="(.*?)"', parts["xl/workbook.xml"])
    if not tab:
        return
    target = re.search(
        f'Id="{tab[1]}"[^>]* Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )
    shared = re.findall("(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""))

    def value(attributes: str, inner: str) -> str | float:
        text = html.unescape(re.sub("<.*?>", "", inner))
        if 't="s"' in attributes:
            return value('t="inlineStr"', shared[int(text)])
        return text if "inlineStr" in attributes else float(text)

    rows = [
        {column: value(attributes, inner) for column, attributes, inner in cells}
        for row in parts[f"xl/{target[1]}"].split("<row")
        if (cells := re.findall(r'(?s)<c r="([A-Z]+)\d+"([^>/]*)>(.*?)</c>', row))
    ]
    for number, row in enumerate(rows[1:], start=1):
        fields = {title.strip(): row.get(column) for column, title in rows[0].items()}
        yield {"record_no": number} | {
            name: _parse_cell(fields.get(title), LINE_TYPES[name].simpleString())
            for name, title in EXPORT_HEADERS.items()
        }


def _parse_cell(cell: str | float | None, kind: str) -> object:
    if not isinstance(cell, float):
        return parse_field(cell, kind)
    if kind == "timestamp_ntz":
        return datetime(1899, 12, 30) + timedelta(seconds=round(cell * 86_400))
    return parse_field(np.format_float_positional(cell, trim="-"), kind)


def standardize(values: np.ndarray) -> np.ndarray:
    """Population z-scores of each column."""
    deviations = values.std(axis=0)
    return (values - values.mean(axis=0)) / np.where(deviations > 0, deviations, 1)


def pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """All Euclidean distances, with a row per point."""
    return np.linalg.norm(points[:, None] - others, axis=2)


def silhouette(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Each point's silhouette, from all pairs."""
    scores = np.zeros(len(points))
    for index, row in enumerate(pairwise_distances(points, points)):
        own = labels == labels[index]
        if own.sum() > 1:
            a = row[own].sum() / (own.sum() - 1)
            b = min(row[labels == other].mean() for other in np.unique(labels[~own]))
            scores[index] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def best_wcss(points: np.ndarray, k: int, attempts: int = 15) -> float:
    """The least within-cluster sum of squares that many runs of k-means find."""
    random, best = np.random.default_rng(k), math.inf
    for _ in range(attempts):
        centres = points[[random.integers(len(points))]]
        while len(centres) < k:
            odds = pairwise_distances(points, centres).min(axis=1) ** 2
            centres = np.vstack([centres, random.choice(points, p=odds / odds.sum())])
        for _ in range(30):
            labels = pairwise_distances(points, centres).argmin(axis=1)
            centres = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        best = min(best, np.sum(pairwise_distances(points, centres).min(axis=1) ** 2))
    return best


def add_intercept(features: np.ndarray) -> np.ndarray:
    """The design matrix."""
    return np.column_stack([np.ones(len(features)), features]).astype(float)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The logistic function."""
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic_weights(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The optimum of the L2-penalized logistic loss, by Newton's method."""
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        p = sigmoid(design @ weights)
        hessian = design.T * (p * (1 - p)) @ design + penalty
        weights -= np.linalg.solve(hessian, design.T @ (p - labels) + penalty @ weights)
    return weights


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """The share of positive-negative pairs in the right order, ties counting half."""
    return float(
        np.mean(np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1) / 2
    )


def f_tail(f_value: float, model_df: int, error_df: int) -> float:
    """The upper tail of the F distribution, by integrating its density over an angle."""
    nodes, weights = np.polynomial.legendre.leggauss(400)

    def integral(start: float) -> float:
        width = min(math.pi / 2 - start, 15 / math.sqrt(error_df))
        angles = start + (nodes + 1) * width / 2
        density = np.sin(angles) ** (model_df - 1) * np.cos(angles) ** (error_df - 1)
        return width * weights @ density

    return integral(math.atan(math.sqrt(model_df * f_value / error_df))) / integral(0)


def t_two_sided(t_value: float, df: int) -> float:
    """The two-sided Student probability."""
    return f_tail(t_value**2, 1, df)
