"""Tests for the data quality jobs, using synthetic data and hand-computed results."""

from tests.support import july_at, delivery, july, make_registry_rows

HEAD_OFFICE = "01234567000110"
BRANCH = "01234567000201"
STRANGER = "99999999000110"


def make_custom_registry_rows(*rows):
    return [
        {"registry_pos": position, "partner_id": partner_id, **fields}
        for position, (partner_id, fields) in enumerate(rows, 1)
    ]


def test_registry_load_converts_null_markers_except_in_partner_id(expect):
    fields = {
        "owner_name": "NULL",
        "partner_name": ' "a",\r\nb',
        "registry_tax_id": "007",
        "base_code": " nan ",
    }
    expected_row = (
        1,
        None,
        "NA",
        ' "a",\r\nb',
        "007",
        " nan ",
        None,
        None,
        "0",
        None,
        None,
    )
    expect(
        "registry_load",
        [expected_row],
        partner_registry=make_registry_rows(
            "NA", **fields, source_key="", email_partner="0"
        ),
    )


def test_flags_invalid_file_names(expect):
    invalid_names = [
        "b.c_20260701_.csv",
        "bxc_20260701.csv",
        "b.c_20260702.csv",
        "b.c_20260701.CSV",
        None,
        None,
    ]
    deliveries = [
        delivery("A", july(1), file_name=name)
        for name in ("b.c_20260701.csv", "b.c_20260701_12.csv", *invalid_names)
    ]
    expected = [("A", july(1), name, "b.c_20260701.csv") for name in invalid_names]
    expect(
        "file_name_check",
        expected,
        deliveries=deliveries,
        partner_registry=make_registry_rows("A", base_code="b.c"),
    )


def test_classifies_tax_id_mismatches(expect):
    mismatch_types = {
        None: "missing",
        "1.234.567/0001-10": "format",
        BRANCH: "branch",
        f"0{HEAD_OFFICE}": "other",
    }
    expect(
        "tax_id_mismatches",
        [
            ("A", tax_id, mismatch_type, 1, july(1))
            for tax_id, mismatch_type in mismatch_types.items()
        ],
        deliveries=[
            delivery("A", july(1), tax_id=tax_id)
            for tax_id in (HEAD_OFFICE, *mismatch_types)
        ],
        partner_registry=make_registry_rows("A", "A", registry_tax_id=HEAD_OFFICE),
    )


def test_matches_unregistered_sender_by_id_before_tax_id(expect):
    registered_tax_ids = [
        ("C", HEAD_OFFICE),
        ("B", HEAD_OFFICE),
        ("B", BRANCH),
        ("A", "123"),
    ]
    sender_tax_ids = [
        (" a", HEAD_OFFICE),
        ("x", HEAD_OFFICE),
        ("x", BRANCH),
        ("y", "123"),
        ("y", STRANGER),
        ("A", BRANCH),
    ]
    expect(
        "unregistered_sender_matching",
        [
            (" a", 1, "id", "A", 1),
            ("x", 2, "tax_id", "C", 2),
            ("y", 2, "none", None, 0),
        ],
        partner_registry=make_custom_registry_rows(
            *(
                (partner, {"registry_tax_id": tax_id})
                for partner, tax_id in registered_tax_ids
            )
        ),
        deliveries=[
            delivery(sender, july(1), tax_id=tax_id)
            for sender, tax_id in sender_tax_ids
        ],
    )


def test_reports_registry_quality_issues(expect):
    valid_fields = {
        "partner_name": "Firm",
        "registry_tax_id": BRANCH,
        "email_partner": "p@x; q@x",
        "email_internal": "d@hq",
    }
    overrides_by_issue = {
        "no_name": {"partner_name": "\xa0"},
        "bad_tax_id": {"registry_tax_id": BRANCH[1:]},
        "no_partner_contact": {"email_partner": " 0 "},
        "no_internal_contact": {"email_internal": None},
        "malformed_address": {"email_extra": "e@x;"},
    }
    registry = make_custom_registry_rows(
        *(
            (issue, valid_fields | overrides)
            for issue, overrides in overrides_by_issue.items()
        ),
        *zip("AAB", [valid_fields] * 3),
    )
    expected = [
        (position, issue, issue) for position, issue in enumerate(overrides_by_issue, 1)
    ]
    expected += [(6, "A", "repeated_id"), (7, "A", "repeated_id")]
    expect("registry_quality_report", expected, partner_registry=registry)


def test_contact_history_skips_superseded_and_noop_edits(expect):
    changes = [(3, None), (1, "overruled@x"), (1, "a@x"), (2, "a@x"), (4, None)]
    edits = [
        {
            "edit_id": edit_id,
            "partner_id": "A",
            "field_name": "email_extra",
            "edited_at": july_at(day),
            "new_value": value,
        }
        for edit_id, (day, value) in enumerate(changes)
    ]
    expected = [
        ("A", "email_extra", 1, "a@x", july_at(1), july_at(3)),
        ("A", "email_extra", 2, None, july_at(3), None),
    ]
    expect("contact_history", expected, contact_edits=edits)


def test_groups_related_partners_transitively(expect):
    registry = make_custom_registry_rows(
        ("C", {"registry_tax_id": HEAD_OFFICE}),
        ("B", {"registry_tax_id": BRANCH, "email_partner": " Shared@x"}),
        (
            "A",
            {"email_extra": "shared@x", "email_partner": "0", "email_internal": "d@hq"},
        ),
        (
            "D",
            {
                "registry_tax_id": BRANCH[:-1],
                "email_partner": "0",
                "email_internal": "d@hq",
            },
        ),
    )
    expect(
        "partner_groups",
        [("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1)],
        partner_registry=registry,
    )
