"""Test pseudonymization with exact round trips and independent validators. All PII is synthetic test data."""

import ipaddress
import random
import re
from datetime import date, datetime, timedelta
from hashlib import sha256

import pytest

from goose_egg.llm import queries
from goose_egg.llm.pseudonyms import pseudonymize
from goose_egg.session import scratch_table
from tests.llm.corpus import collect_by_id, make_documents, make_sentence
from tests.support import get_executed_plan, read_dicts, collect_tuples

SECRET_KEY = "made-up key"


def passes_luhn(number):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", number))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(iban):
    iban = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def shape(value):
    return re.sub(r"\d", "9", value)


VALID_PII_VALUES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "5500-0000-0000-0004",
        "3782 822463 10005",
    ],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["123-45-6789", "667-01-0001", "899-99-9999"],
    "date": ["2024-02-29", "02/29/2024", "29.02.2024", "1900-01-01", "2099-12-31"],
    "ipv4": ["192.0.2.1", "0.0.0.0", "255.255.255.255"],
    "phone": ["+1 (017) 555-0113", "202-555-0113", "+44 20 7946 0958", "+442079460958"],
    "email": ["Jo.Doe+1@mail.example.com", "éa.34@example.org"],
}
INVALID_PII_TEXT = "4111111111111112 9111111111111110 666-45-6789 2023-02-29 1899-12-31 256.1.1.1 1.02.3.4 1.2.3.4.5 x2024-02-29"


def pseudonymize_texts(spark, texts, key=SECRET_KEY):
    return [
        text
        for _, text in collect_tuples(
            pseudonymize(make_documents(spark, texts), key), "doc_id", "text"
        )
    ]


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    pii_types, values = zip(
        *(
            (pii_type, value)
            for pii_type, values in VALID_PII_VALUES.items()
            for value in values
        )
    )
    text = "; ".join(values) + f". {INVALID_PII_TEXT} DE00370400440532013000"
    pseudonymized_df = pseudonymize(
        make_documents(spark, [text, f"Again ({values[0]})."]), SECRET_KEY
    )
    assert not re.search(
        "Python|Arrow|Pandas|UDF|hashpartitioning", get_executed_plan(pseudonymized_df)
    )
    first, second = (row for _, row in sorted(collect_by_id(pseudonymized_df).items()))
    assert tuple(entry["kind"] for entry in first["replaced"]) == pii_types
    pseudonyms = dict(zip(values, (entry["pseudonym"] for entry in first["replaced"])))
    assert (
        first["text"]
        == "; ".join(pseudonyms.values())
        + f". {INVALID_PII_TEXT} DE00370400440532013000"
    )
    assert second["text"] == f"Again ({pseudonyms[values[0]]})."
    assert all(original != pseudonym for original, pseudonym in pseudonyms.items())
    assert all(
        shape(original) == shape(pseudonyms[original])
        for pii_type, original in zip(pii_types, values)
        if pii_type not in ("ipv4", "email")
    )
    assert all(
        passes_luhn(pseudonyms[card]) and pseudonyms[card][0] == card[0]
        for card in VALID_PII_VALUES["card"]
    )
    assert all(passes_mod_97(pseudonyms[iban]) for iban in VALID_PII_VALUES["iban"])
    assert all(
        ipaddress.ip_address(pseudonyms[address]).version == 4
        for address in VALID_PII_VALUES["ipv4"]
    )
    assert re.fullmatch(
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\+\d@mail\.example\.com",
        pseudonyms[VALID_PII_VALUES["email"][0]],
    )
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert (
        pseudonyms["+44 20 7946 0958"].replace(" ", "") == pseudonyms["+442079460958"]
    )
    dates_with_formats = zip(
        VALID_PII_VALUES["date"], ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y")
    )
    assert (
        len(
            {
                datetime.strptime(pseudonyms[date_str], date_format)
                for date_str, date_format in dates_with_formats
            }
        )
        == 1
    )
    assert pseudonymize_texts(spark, [values[0]], "another key") != [
        pseudonyms[values[0]]
    ]


def test_undo_with_same_key_restores_original_text(spark):
    rng = random.Random(1)
    card_numbers = (
        f"{rng.randint(2, 6)}{rng.randrange(10**18):018}"[: rng.randint(13, 19)]
        for _ in range(3000)
    )
    values = [
        *filter(passes_luhn, card_numbers),
        *(
            f"{rng.randint(1, 899):03}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}"
            for _ in range(300)
        ),
        *(str(ipaddress.ip_address(rng.getrandbits(32))) for _ in range(300)),
        *(str(date(1900, 1, 1) + timedelta(days)) for days in range(0, 73_049, 97)),
        *(f"{name}@example.com" for name in "abcdefghijklmnopqrstuvwxyz"),
        *(value for values in VALID_PII_VALUES.values() for value in values),
    ]
    docs = make_documents(
        spark, [f"Mail {value}, please." for value in dict.fromkeys(values)]
    )
    pseudonymized_df = scratch_table(pseudonymize(docs, SECRET_KEY))
    assert pseudonymized_df.select("text").distinct().count() == docs.count()
    assert collect_tuples(
        pseudonymize(pseudonymized_df, SECRET_KEY, undo=True), "doc_id", "text"
    ) == collect_tuples(docs, "doc_id", "text")


def test_handles_edge_case_rows(spark):
    long_text = make_sentence("long", 100_000)
    ssn = "123-45-6789"
    rows = [
        {"doc_id": None, "text": ssn},
        None,
        "",
        f"{long_text} {ssn}",
        "7" * 200_000,
        f"{ssn} " * 3000,
    ]
    pseudonym, *other_texts = pseudonymize_texts(
        spark, [*rows, *[{"doc_id": 9, "text": ssn}] * 2]
    )
    assert other_texts == [
        None,
        "",
        f"{long_text} {pseudonym}",
        "7" * 200_000,
        f"{pseudonym} " * 3000,
        pseudonym,
        pseudonym,
    ]
    assert pseudonymize_texts(spark, []) == []
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_documents(spark, []), "")


def test_query_replaces_pii_and_preserves_other_text(spark, larger_dir):
    pii_pattern = (
        r"\w\S*@\S+\.com|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b[2-6]\d{15}\b"
    )
    pseudonymized_by_id = collect_by_id(queries.pseudonymized_texts(spark, larger_dir))
    pii_count = 0
    for doc in read_dicts(larger_dir, "documents"):
        text = pseudonymized_by_id[doc["doc_id"]]["text"]
        values = [
            value
            for value in re.findall(pii_pattern, doc["text"])
            if not value.isdigit() or passes_luhn(value)
        ]
        assert not any(value in text for value in values)
        assert re.sub(pii_pattern, "", text) == re.sub(pii_pattern, "", doc["text"])
        pii_count += len(values)
    assert pii_count > 30


def test_round_trips_unicode_alternate_formats_and_values_adjacent_to_digits(spark):
    values = [
        "иван.петров@example.com",
        "田中太郎@example.jp",
        "jo.smith@münchen.de",
        "25/12/1984",
        "7/4/1984",
    ]
    values += [
        "202 555 0113",
        "FR14 2004 1010 0505 0001 3M02 606",
        "4111111111111111",
        "+44 20 7946 0958",
    ]
    values += ["BE68 5390 0754 7034", "1984-12-25"]
    text = "; ".join(
        map("".join, zip(values, [""] * 7 + ["-12/27", " 1234 5678", " 2024", ""]))
    )
    pseudonymized_df = scratch_table(
        pseudonymize(make_documents(spark, [text]), SECRET_KEY)
    )
    pseudonyms = [entry["pseudonym"] for entry in pseudonymized_df.first().replaced]
    assert [len(pseudonym) for pseudonym in pseudonyms] == [
        len(value) for value in values
    ]
    assert not any(
        value.split("@")[0] in pseudonymized_df.first().text for value in values
    )
    assert re.fullmatch(
        r"[\u0430-\u047f]{4}\.[\u0430-\u047f]{6}@example\.com", pseudonyms[0]
    ) and passes_mod_97(pseudonyms[6])
    assert datetime.strptime(pseudonyms[3], "%d/%m/%Y") == datetime.fromisoformat(
        pseudonyms[-1]
    )
    assert pseudonymize(pseudonymized_df, SECRET_KEY, undo=True).first().text == text


def reference_feistel(pii_type, digits):
    """Apply a ten-round Feistel network to the two halves of a digit string."""
    moduli = 10 ** (len(digits) // 2), 10 ** (len(digits) - len(digits) // 2)
    halves = list(divmod(int(digits), moduli[1]))
    for round_index in range(10):
        message = "|".join(
            map(
                str,
                (
                    SECRET_KEY,
                    pii_type,
                    *moduli,
                    round_index,
                    halves[1 - round_index % 2],
                ),
            )
        )
        offset = int(sha256(message.encode()).hexdigest()[:15], 16)
        halves[round_index % 2] = (halves[round_index % 2] + offset) % moduli[
            round_index % 2
        ]
    return str(halves[0] * moduli[1] + halves[1]).zfill(len(digits))


def test_account_and_subscriber_digits_match_reference_feistel(spark):
    phone = "+353871234567890"
    iban = "PL61109010140000071219812874"
    card = "4111111111111111"
    new_phone, new_iban, new_card = pseudonymize_texts(spark, [phone, iban, card])
    assert new_phone == "+353" + reference_feistel("phone", phone[4:])
    assert new_iban[4:] == reference_feistel("iban", iban[4:]) and passes_mod_97(
        new_iban
    )
    assert new_card[:-1] == "4" + reference_feistel("card", card[1:-1])


def test_overlapping_matches_resolve_by_start_offset_then_type_priority(spark):
    texts = ["+378282246310005", "378282246310005", "4111111111111111@example.com"]
    pii_types = collect_tuples(
        pseudonymize(make_documents(spark, texts), SECRET_KEY),
        "doc_id",
        "replaced.kind",
    )
    assert pii_types == [(0, ["phone"]), (1, ["card"]), (2, ["email"])]
