"""Salary expressions. A parsed salary is an array of entries, one per contract type, sorted by contract."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import map_entries, rint, struct, transform, when

from offerlake.functions import json_values
from offerlake.functions.arrays import find_first, deduplicate_by_name

# Contract types compared in the pay reports, mapped to their chart labels.
MAIN_CONTRACTS = {"b2b": "B2B", "permanent": "Permanent"}

# Schema of a JSON pay range.
PAY_RANGE_SCHEMA = json_values.object_schema("from", "to", "currency")


def salary_entry(
    contract: Column, pay_from: Column, pay_to: Column, currency: Column
) -> Column:
    return struct(
        contract.alias("contract"),
        pay_from.alias("pay_from"),
        pay_to.alias("pay_to"),
        currency.alias("currency"),
    )


def entry_from_json(contract: Column, pay_range: Column) -> Column:
    """Build a contract's salary entry from a pay range parsed with `PAY_RANGE_SCHEMA`."""
    return salary_entry(
        contract,
        json_values.as_number(pay_range["from"]),
        json_values.as_number(pay_range["to"]),
        json_values.as_text(pay_range["currency"]),
    )


def parse_salary(text: Column) -> Column:
    """Type `{"b2b": {"from": 9000, "to": 12000, "currency": "pln"}}`; null if it is no JSON object."""
    members = map_entries(
        json_values.parse(text, json_values.map_schema(PAY_RANGE_SCHEMA))
    )
    entries = transform(
        members,
        lambda member: entry_from_json(
            json_values.as_text(member["key"]), member["value"]
        ),
    )
    return deduplicate_by_name(entries, "contract")


def get_contract_entry(salary: Column, contract: Column | str) -> Column:
    """Return a parsed salary's entry for the contract type, or null if there is none."""
    return find_first(salary, lambda entry: entry["contract"] == contract)


def is_priced(entry: Column) -> Column:
    """Check whether an entry has both pay bounds and a currency."""
    return (
        entry["pay_from"].isNotNull()
        & entry["pay_to"].isNotNull()
        & entry["currency"].isNotNull()
    )


def is_comparable(entry: Column) -> Column:
    """Check whether an entry qualifies for the pay reports: it is priced and its contract is in `MAIN_CONTRACTS`."""
    return is_priced(entry) & entry["contract"].isin(*MAIN_CONTRACTS)


def midpoint(entry: Column) -> Column:
    """Return the pay range midpoint as a whole number: truncated if both bounds are integers, otherwise rounded."""
    low, high = entry["pay_from"], entry["pay_to"]
    mean = (low + high) / 2
    return when((rint(low) == low) & (rint(high) == high), mean - mean % 1).otherwise(
        F.round(mean)
    )
