"""Tests for policy parsing and validation on construction."""

import json
from dataclasses import replace

import pytest

from shelfspark.policy import DEFAULT_POLICY, Policy, PolicyError, PriceBands

DEFAULT_POLICY_DICT = json.loads(DEFAULT_POLICY.to_json())


def override_policy_json(section: str, value: object) -> str:
    merged = (
        {**DEFAULT_POLICY_DICT[section], **value} if isinstance(value, dict) else value
    )
    return json.dumps({**DEFAULT_POLICY_DICT, section: merged})


def test_default_policy_json_round_trip():
    assert Policy.from_json(DEFAULT_POLICY.to_json()) == DEFAULT_POLICY
    assert DEFAULT_POLICY.policy_version == "category-decision-v2"


def test_price_bands_are_optional_and_notes_are_ignored():
    policy_dict = {
        name: value
        for name, value in DEFAULT_POLICY_DICT.items()
        if name != "price_bands"
    }
    assert (
        Policy.from_json(json.dumps({**policy_dict, "notes": "agreed in May"}))
        == DEFAULT_POLICY
    )


@pytest.mark.parametrize(
    "section", [name for name in DEFAULT_POLICY_DICT if name != "price_bands"]
)
def test_rejects_missing_required_section(section):
    with pytest.raises(PolicyError, match=f"lacks {section}"):
        Policy.from_json(
            json.dumps(
                {
                    name: value
                    for name, value in DEFAULT_POLICY_DICT.items()
                    if name != section
                }
            )
        )


@pytest.mark.parametrize(
    ("section", "value", "complaint"),
    [
        ("scoring_weights", {"gmv": 0.35001}, "add up to 1"),
        ("scoring_weights", {"returns": 0}, "no setting named returns"),
        ("scoring_weights", {"gmv": "0.35"}, "must be a number"),
        ("scoring_weights", {"gmv": float("nan")}, "must be a number"),
        ("benchmark_categories", [], "at least one benchmark"),
        ("benchmark_categories", ["housewares"], "can't be a benchmark"),
        ("benchmark_categories", "toys", "must be a list"),
        ("thresholds", {"delist_percentile": 0}, "strictly between"),
        ("thresholds", {"delist_percentile": 1}, "strictly between"),
        ("pricing", {"price_moves": [-0.05, 0.1]}, r"must include \+5%"),
        ("promotion_windows", {"event_end": "2017-11-01"}, "ends before it starts"),
        ("promotion_windows", {"event_end": "soon"}, "must be a date"),
        ("price_bands", {"edges": [50, 25, 100]}, "edges must rise"),
        ("price_bands", {"margins": [0.2]}, "one margin for each band"),
    ],
)
def test_rejects_invalid_setting_with_descriptive_error(section, value, complaint):
    with pytest.raises(PolicyError, match=complaint):
        Policy.from_json(override_policy_json(section, value))


def test_weight_sum_tolerates_rounding_error():
    assert (
        Policy.from_json(
            override_policy_json("scoring_weights", {"gmv": 0.3500000001})
        ).scoring_weights.gmv
        > 0.35
    )


@pytest.mark.parametrize("text", ["{", "[]"])
def test_rejects_malformed_or_non_object_json(text):
    with pytest.raises(PolicyError):
        Policy.from_json(text)


def test_fingerprint_depends_on_values_not_key_order():
    reordered = Policy.from_json(json.dumps(DEFAULT_POLICY_DICT, sort_keys=True))
    assert reordered.fingerprint() == DEFAULT_POLICY.fingerprint()
    assert (
        replace(DEFAULT_POLICY, main_category="toys").fingerprint()
        != DEFAULT_POLICY.fingerprint()
    )


def test_margin_sheet_is_matched_to_bands_by_price_not_row_order():
    sheet = "basis,price_min_eur,assumed_margin_rate\nquote,100,0.5\nguess,0,0.1\nguess,50,0.3\nguess,25,0.2\n"
    assert PriceBands().with_margin_sheet(sheet).margins == (0.1, 0.2, 0.3, 0.5)
    for invalid_sheet in [
        sheet.replace(",25,", ",24,"),
        sheet.replace("0.5", "half"),
        sheet.replace("0.5", "50"),
    ]:
        with pytest.raises(PolicyError):
            PriceBands().with_margin_sheet(invalid_sheet)
