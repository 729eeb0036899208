"""Tests for secret detection. All keys, passwords and digests in this module are synthetic."""

import base64
import random
import re
import string
import uuid
from hashlib import sha256

import pytest

from hailyard.llm.jobs import secret_findings
from tests.llm.samples import make_documents, read_sample_rows
from tests.support import collect_sorted_tuples

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_scan(text):
    spans_by_kind = {
        "assign": [
            match.span()
            for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
            if len(match[2]) >= 8
        ],
        "access": [
            match.span()
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 16
        ],
        "hex": [
            match.span()
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 32
        ],
    }
    spans = sorted(
        (start, rank, kind, end)
        for rank, kind in enumerate(spans_by_kind)
        for start, end in spans_by_kind[kind]
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        *map(len, spans_by_kind.values()),
        sha256(serialized_spans.encode()).hexdigest(),
    )


def test_sample_findings_match_reference_regex_scan(spark, data_dir):
    expected = sorted(
        (row["doc_id"], *reference_secret_scan(row["text"]), 0)
        for row in read_sample_rows(data_dir, "documents")
    )
    assert (
        collect_sorted_tuples(secret_findings(spark, data_dir).drop("spans"))
        == expected
    )
