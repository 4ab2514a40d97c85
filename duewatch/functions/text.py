"""Normalization and validation of manually entered names, contacts and tax ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.columns import ColumnLike, as_column, is_true

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The text shown in notices for a null registry value, and the placeholders that indicate a missing contact.
MISSING_TEXT = "nan"
PLACEHOLDERS = ("0", "nan", "", "None")

ADDRESS_SEPARATOR = ";"
_EMAIL_PATTERN = r"\A[^@\p{IsWhite_Space}]+@[^@\p{IsWhite_Space}]+\z"

# A tax id has 14 digits: the first 8 identify the company and the rest identify the branch.
TAX_ID_DIGITS = 14
TAX_ROOT_DIGITS = 8


def strip(text: ColumnLike) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(as_column(text), F.lit(WHITE_SPACE))


def normalize_name(text: ColumnLike) -> Column:
    """Trim and uppercase a name for grouping. Returns null if the result is empty."""
    return F.nullif(F.upper(strip(text)), F.lit(""))


def normalize_address(text: ColumnLike) -> Column:
    """Trim and lowercase a contact address for comparison."""
    return F.lower(strip(text))


def mailbox(text: ColumnLike) -> Column:
    """Return the normalized email address, or null if the text contains no '@'."""
    return F.when(as_column(text).contains("@"), normalize_address(text))


def clean_contact(cell: ColumnLike) -> Column:
    """Trim a registry contact for use in a notice, replacing null with `MISSING_TEXT`."""
    return F.coalesce(strip(cell), F.lit(MISSING_TEXT))


def is_placeholder(cell: ColumnLike) -> Column:
    """Check whether a registry contact is null or a placeholder value."""
    return clean_contact(cell).isin(*PLACEHOLDERS)


def has_malformed_address(cell: ColumnLike) -> Column:
    """Check whether a non-placeholder contact contains a malformed email address."""
    addresses = F.split(as_column(cell), ADDRESS_SEPARATOR)
    return ~is_placeholder(cell) & F.exists(
        addresses, lambda address: ~strip(address).rlike(_EMAIL_PATTERN)
    )


def parse_recipients(*address_columns: str) -> Column:
    """Parse columns of ';'-separated addresses into one array of distinct, normalized email addresses."""
    addresses = F.split(
        F.concat_ws(ADDRESS_SEPARATOR, *address_columns), ADDRESS_SEPARATOR
    )
    return F.array_distinct(F.array_compact(F.transform(addresses, mailbox)))


def is_valid_tax_id(text: ColumnLike) -> Column:
    """Check whether the text is a well-formed tax id. Returns false for null."""
    return is_true(as_column(text).rlike(rf"\A[0-9]{{{TAX_ID_DIGITS}}}\z"))


def normalize_tax_id(text: ColumnLike) -> Column:
    """Strip non-digits from a tax id and left-pad it with zeros. Returns null if it has no digits or too many."""
    digits = F.regexp_replace(as_column(text), "[^0-9]", "")
    return F.when(
        F.length(digits).between(1, TAX_ID_DIGITS), F.lpad(digits, TAX_ID_DIGITS, "0")
    )


def extract_tax_root(tax_id: ColumnLike) -> Column:
    """Extract the tax id prefix shared by all branches of a company."""
    return F.substring(as_column(tax_id), 1, TAX_ROOT_DIGITS)
