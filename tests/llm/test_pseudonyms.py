import re
from collections import Counter
from datetime import date, datetime
from ipaddress import IPv4Address

from pyspark.sql.functions import col, expr, lit, size

from bonusgrid.llm.pseudonyms import feistel_permute, pseudonymise, depseudonymise
from tests.comparison import collect_row_counts
from tests.llm.corpora import documents, edge_case_documents

# The secret and all PII values are synthetic test data.
SECRET = "not a real secret"
PII_SAMPLES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "667-45-6789": "ssn",
    "+1 (212) 555-0147": "phone",
    "212.555.0147": "phone",
    "+49 30 23125000": "phone",
    "192.0.2.45": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "February 29, 2024": "date",
    "Jo.doe-42@mail.example.com": "email",
}
INVALID_PII_TEXT = (
    "4111111111111112 DE88370400440532013000 666-45-6789 256.1.1.1 01.2.3.4 2023-02-29"
)
NON_PII_TEXT = "Version 2.0, 1.2.3.4.5, a4111111111111111, 1234567, 31.12.1899, @home"


def shape(text: str) -> str:
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def test_feistel_network_permutes_entire_domain(spark):
    mixed_radix_digits = expr(
        "array(struct(id % 7 AS numeral, 7L AS radix), struct(id div 7 % 10 AS numeral, 10L AS "
        "radix), struct(id div 70 AS numeral, 3L AS radix))"
    )
    pairs = (
        spark.range(210)
        .select(
            mixed_radix_digits.numeral, feistel_permute(mixed_radix_digits, lit("key"))
        )
        .collect()
    )
    assert sorted(new for _, new in pairs) == sorted(old for old, _ in pairs)
    assert sum(old == new for old, new in pairs) < 8


def test_pseudonyms_are_valid_format_preserving_and_consistent(spark):
    rows = [
        (doc_id, f"see <{value}>. {value}.") for doc_id, value in enumerate(PII_SAMPLES)
    ]
    pseudonyms = {}
    results = pseudonymise(documents(spark, rows), SECRET).collect()
    for row, (value, pii_type) in zip(results, PII_SAMPLES.items(), strict=True):
        pseudonyms[value] = re.fullmatch(r"see <(.*)>\. \1\.", row.text)[1]
        assert row.kinds == [pii_type, pii_type] and row.size == "mine"
        assert pseudonyms[value] != value
        assert shape(pseudonyms[value]) == shape(value) or value.startswith("February")
    for value in (
        value for value, pii_type in PII_SAMPLES.items() if pii_type == "card"
    ):
        luhn_terms = (
            int(d) * (1 + i % 2)
            for i, d in enumerate(reversed(digits(pseudonyms[value])))
        )
        assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    for iban in (
        pseudonyms[value].replace(" ", "")
        for value, pii_type in PII_SAMPLES.items()
        if pii_type == "iban"
    ):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert IPv4Address(pseudonyms["192.0.2.45"])
    assert digits(pseudonyms["4111 1111 1111 1111"]) == pseudonyms["4111111111111111"]
    assert digits(pseudonyms["+1 (212) 555-0147"]) == "1" + digits(
        pseudonyms["212.555.0147"]
    )
    expected_date = date.fromisoformat(pseudonyms["2024-02-29"])
    assert (
        datetime.strptime(pseudonyms["29.02.2024"], "%d.%m.%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["February 29, 2024"], "%B %d, %Y").date()
        == expected_date
    )


def test_detects_pii_adjacent_to_other_numbers(spark):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    phone = "+49 30 231250"
    phrases = [
        ("2024", card),
        ("5512", card),
        ("5555 5555 5555 4444", "2027"),
        ("5555 5555 5555 4444", card),
        ("5555 5555 5555 4444", "2024-01-15"),
        (iban, "100 EUR"),
        (iban, "BANK 2024"),
        (iban, "2024-01-15"),
        (iban, "15 January 2024"),
        (phone, card),
        (phone, "2024-01-15"),
        (phone, "01/15/2024"),
        (phone, "667-45-6789"),
    ]
    texts = {text for phrase in phrases for text in (*phrase, " ".join(phrase))}
    docs = documents(spark, list(enumerate(texts))).withColumn("plain", col("text"))
    output_by_text = dict(pseudonymise(docs, SECRET).select("plain", "text").collect())
    output_by_phrase = {phrase: output_by_text[" ".join(phrase)] for phrase in phrases}
    assert [
        p
        for p in phrases
        if output_by_phrase[p] != " ".join(map(output_by_text.get, p))
    ] == []


def test_depseudonymise_restores_text_only_with_correct_secret(spark):
    text = "é " * 50_000 + "; ".join(PII_SAMPLES) + " at 2024-01-15T10:00"
    pseudonymised = pseudonymise(documents(spark, [(1, text)]), SECRET).first().text
    assert "2024-01-15" not in pseudonymised
    assert (
        depseudonymise(documents(spark, [(1, pseudonymised)]), SECRET).first().text
        == text
    )
    assert (
        depseudonymise(documents(spark, [(1, pseudonymised)]), "another").first().text
        != text
    )


def test_invalid_pii_and_edge_case_rows_are_unchanged(spark):
    rows = [(1, INVALID_PII_TEXT), (2, NON_PII_TEXT), *edge_case_documents(10)]
    result_df = pseudonymise(documents(spark, rows), SECRET)
    actual = collect_row_counts(result_df.select("doc_id", "text", size("kinds")))
    assert actual == Counter((*row, 0) for row in rows)
    assert pseudonymise(documents(spark, []), SECRET).isEmpty()
