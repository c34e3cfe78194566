"""Tests for secret detection against Python regular expressions and held-out tokens. All credentials are fake."""

import hashlib
import math
import random
import re
import string
import uuid
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kinrate.llm import secrets
from kinrate.llm.queries import secret_spans
from kinrate.llm.tables import read_table
from tests.llm.corpus import (
    to_document_rows,
    make_documents_df,
    make_edge_case_texts,
    generate_text,
    get_dataset_dir,
    write_corpus,
)
from tests.support import assert_same_rows, create_dataframe, get_executed_plan

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "EXAMPLE0" * 2
TOKEN = "q7ZxK2mVb9TfW4hJ0sLpY6dN"
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
IDENTIFIERS = """
getDefaultConnectionTimeout AbstractSingletonProxyFactoryBean maximum_number_of_retries DEFAULT_RETENTION_INTERVAL
internationalization-settings src/main/resources/templates Donaudampfschifffahrtsgesellschaft release-notes-2024-11-05
renderNavigationSidebarItems calculate_monthly_interest_rate
""".split()


@pytest.fixture(scope="module")
def model(compiled):
    return secrets.fit_randomness(
        secrets.generate_labelled_samples(
            read_table(compiled, get_dataset_dir(), "documents")
        )
    )


def reference_secret_scan(text):
    matches = [
        (match.start(), f"{kind}:{match.start()}:{match.end()}")
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for _, span in sorted(matches, key=lambda item: item[0])]


def test_pattern_spans_match_python_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "paſſword",
        "Secret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "\U0001f600",
        "é",
        "AKIA",
    ]
    fragments += [HEX, HEX[:15], ACCESS, ACCESS[:17], TOKEN, "password=", "token = '"]
    texts = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(30)))) for n in range(300)
    ] + make_edge_case_texts()
    texts.append((300, f"é {HEX} " * 20_000))
    rows = secret_spans(
        spark, write_corpus(tmp_path, documents=to_document_rows(texts))
    ).collect()

    def summarize_spans(spans):
        counts = (sum(span.startswith(kind) for span in spans) for kind in PATTERNS)
        return (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            ",".join(spans),
        )

    pattern_only_rows = [
        (*row[:-1], re.sub("random:[0-9:]+,?", "", row.spans).strip(","))
        for row in rows
    ]
    assert_same_rows(
        pattern_only_rows,
        [
            (doc_id, *summarize_spans(reference_secret_scan(text or "")))
            for doc_id, text in texts
        ],
    )


def test_log_likelihood_ratio_matches_smoothed_markov_chains(spark):
    samples = [
        ("ab", True),
        ("a é b", True),
        ("aa", False),
        (None, True),
        ("ab", None),
        ("", False),
    ]
    model = secrets.fit_randomness(
        create_dataframe(spark, samples, "value string, is_random boolean")
    )
    n_states = len(secrets.ALPHABET)
    expected = math.log(1 / (n_states + 2) * 3 / (n_states + 2)) - math.log(
        2 / (n_states + 1) * 1 / (n_states + 1)
    )
    assert spark.range(1).select(model.log_ratio(F.lit("aab"))).first()[
        0
    ] == pytest.approx(expected, abs=1e-3)
    expected_unseen = math.log(
        (0.97 / n_states + 0.03 * 3 / (n_states + 2))
        / (0.97 / n_states + 0.03 / (n_states + 1))
    )
    assert spark.range(1).select(model.log_ratio(F.lit("zb"))).first()[
        0
    ] == pytest.approx(expected_unseen, abs=1e-3)


def test_detects_unseen_keys_but_not_unseen_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        secrets.ALPHABET,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 48)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    identifiers = IDENTIFIERS + [
        generate_text(rng, 8, lang).replace(" ", separator)
        for lang in ("en", "de")
        for separator in "_-" * 20
    ]
    flagged_df = secrets.find_secrets(
        make_documents_df(spark, list(enumerate(keys + identifiers))), model
    ).where("size(secrets) > 0")
    flagged_texts = {row.text for row in flagged_df.collect()}
    assert len(flagged_texts.intersection(keys)) >= 0.98 * len(keys)
    assert not flagged_texts.intersection(identifiers)


def test_redaction_masks_values_and_preserves_other_text(spark, model):
    cases = [
        (
            f'\ufeff\U0001f600 token = "{HEX}" é',
            '\ufeff\U0001f600 token = "[SECRET]" é',
        ),
        (f"{TOKEN}\ufeff and {ACCESS}", "[SECRET]\ufeff and [SECRET]"),
        (f"Password: x.{HEX}.{HEX}.y z", "Password: [SECRET] z"),
        ("token = short", "token = short"),
        (
            "3.14159265358979323846264 token=1234567890123456",
            "3.14159265358979323846264 token=[SECRET]",
        ),
        (f"é {HEX} " * 20_000, "é [SECRET] " * 20_000),
        ("", ""),
        (None, None),
    ]
    redacted_df = secrets.redact_secrets(
        make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)]),
        model,
    )
    assert_same_rows(
        redacted_df.select("doc_id", "text"),
        [(n, text) for n, (_, text) in enumerate(cases)],
    )


def test_token_inside_pattern_match_is_reported_once(spark, model):
    spans = (
        secrets.find_secrets(
            make_documents_df(spark, [(1, f"secret={TOKEN} {TOKEN}")]), model
        )
        .first()
        .secrets
    )
    assert spans == [("assign", 0, 7, 31), ("random", 32, 32, 56)]


def test_scan_plan_has_no_python_udf_or_shuffle(compiled):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_executed_plan(secret_spans(compiled, get_dataset_dir("sf0.001"))),
    )


def test_random_spans_match_reference_markov_scan(spark, model):
    rng = random.Random(3)

    def generate_fragment():
        key = "".join(rng.choices(secrets.ALPHABET, k=rng.randrange(8, 30)))
        numbers = str(uuid.UUID(int=rng.getrandbits(128))), str(rng.getrandbits(90))
        return rng.choice(
            [
                key,
                key,
                *numbers,
                rng.choice(IDENTIFIERS),
                "token=",
                HEX,
                ACCESS,
                "é",
                " ",
                " ",
                "\n",
            ]
        )

    def reference_random_spans(text):
        pattern_spans = [
            tuple(map(int, span.split(":")[1:])) for span in reference_secret_scan(text)
        ]
        for match in re.finditer("[A-Za-z0-9+/_-]{16,}", text):
            states = [
                secrets.ALPHABET.index(character)
                for character in re.sub(secrets.UUID, "", match[0])
            ]
            log_ratio = sum(
                model.log_ratios[len(secrets.ALPHABET) * a + b]
                for a, b in pairwise(states)
            )
            is_covered = any(
                start <= match.start() and match.end() <= end
                for start, end in pattern_spans
            )
            if (
                log_ratio >= model.threshold
                and min(states) < len(string.ascii_letters)
                and not is_covered
            ):
                yield match.span()

    texts = [(n, "".join(generate_fragment() for _ in range(12))) for n in range(300)]
    spans_df = secrets.find_secrets(make_documents_df(spark, texts), model).select(
        "doc_id", F.inline("secrets")
    )
    expected = [
        (n, *span) for n, text in texts for span in reference_random_spans(text)
    ]
    assert_same_rows(
        spans_df.where("kind = 'random'").select("doc_id", "start", "end"), expected
    )
    assert len(expected) > 200


def test_detects_short_keys_and_ignores_uuids_and_most_real_identifiers(
    compiled, model
):
    rng = random.Random(4)
    packages = (
        Path(string.__file__).parent / name
        for name in ("", "asyncio", "email", "importlib", "unittest")
    )
    stdlib_source = "".join(
        path.read_text("latin-1")
        for package in packages
        for path in package.glob("*.py")
    )
    samples_by_kind = {
        "key": {
            "".join(rng.choices(secrets.ALPHABET[:62], k=rng.randint(16, 19)))
            for _ in range(200)
        },
        "uuid": {f"/items/{uuid.UUID(int=rng.getrandbits(128))}" for _ in range(200)},
        "name": set(re.findall(r"\b(?:def|class) (\w{16,})", stdlib_source)),
    }
    samples_df = create_dataframe(
        compiled,
        [(kind, text) for kind in samples_by_kind for text in samples_by_kind[kind]],
        "kind string, text string",
    )
    scanned_df = secrets.find_secrets(samples_df.repartition(3), model)
    detection_rates = dict(
        scanned_df.groupBy("kind").agg(F.avg(F.sign(F.size("secrets")))).collect()
    )
    assert (
        detection_rates["key"] > 0.95
        and detection_rates["uuid"] == 0
        and detection_rates["name"] < 0.01
        and len(samples_by_kind["name"]) > 1000
    )
