"""Pseudonyms keep the format, link equal values and leave other text alone. All values are made up."""

from __future__ import annotations

import datetime
import re

from launchframe.llm.pseudonyms import pseudonymise


def _valid_card(text):
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def _masked(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_card string")
    return {r.row.doc_id: r for r in pseudonymise(docs, key).collect()}


def test_formats_and_links(spark):
    values = ["4111 1111 1111 1111", "4111111111111111", "+1 (345) 555-3341", "59.117.254.57", "2020-02-29", "29.02.2020", "12/31/1999", "ab.97@mail2.example.com"]
    got = _masked(spark, [f"é {v} and {v}, {v}. end" for v in values] + values)
    for k, value in enumerate(values):
        new = got[len(values) + k].text
        assert new != value and got[k].text == f"é {new} and {new}, {new}. end"
        if "." not in value or "@" in value:
            assert re.sub(r"[a-z]", "a", re.sub(r"\d", "9", new)) == re.sub(r"[a-z]", "a", re.sub(r"\d", "9", value))
    assert _valid_card(got[8].text) and got[8].text.replace(" ", "") == got[9].text and got[0].n_card == 3
    assert all(int(x) < 256 for x in got[11].text.split("."))
    day = datetime.date.fromisoformat(got[12].text)
    assert got[13].text == day.strftime("%d.%m.%Y")
    assert _masked(spark, values, "other")[0].text != got[8].text


def test_different_values_stay_different(spark):
    days = [str(datetime.date(1900, 1, 1) + datetime.timedelta(k)) for k in range(0, 73_049, 29)]
    phones = [f"+1 (200) 555-{k:04}" for k in range(1500)]
    got = _masked(spark, [" ".join(days), " ".join(phones)])
    assert len(set(re.findall(r"\d{4}-\d\d-\d\d", got[0].text))) == len(days) == got[0].n_date
    assert len(set(re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}", got[1].text))) == len(phones)


def test_other_text_is_left_alone(spark):
    texts = [None, "", "no numbers", "4111111111111112", "999.1.1.1", "2021-02-30", "version 1.2.3.4.5", "12345", "a @ b", "1700-01-01",
             "w " * 30_000 + "7", "x" * 50_000 + "@", "\\d $1 5\n\n"]
    got = _masked(spark, texts)
    assert [got[i].text for i in range(len(texts))] == texts
    assert all(r[f"n_{k}"] == 0 for r in got.values() for k in ("email", "phone", "date", "ip", "card", "iban"))
    assert _masked(spark, texts[:1])[0].text is None


def test_cards_beside_other_numbers(spark):
    card, ip = "4111 1111 1111 1111", "59.117.254.57"
    texts = [f"{card} 12/25", f"{card} 123", f"{card} {ip}", f"{card} 2020-02-29", f"{card} {card}", f"1234 {card}", f"{card} 030 12345678",
             f"{card} 12a", "1 2 3 " * 5000, card, ip, "4111111111111111 4111111111111111 12"]
    got = _masked(spark, texts)
    new, other = got[9].text, got[10].text
    assert [got[i].text for i in (0, 1, 2, 4, 5, 7)] == [f"{new} 12/25", f"{new} 123", f"{new} {other}", f"{new} {new}", f"1234 {new}", f"{new} 12a"]
    assert (got[3].n_card, got[3].n_date, got[6].n_card, got[6].n_phone, got[4].n_card, got[11].n_card) == (1, 1, 1, 1, 2, 2)


def test_phone_forms(spark):
    phones = ["(017) 555-7713", "017-555-7713", "+49 30 12345678", "+49 (0)30 12345678", "0049 30 12345678", "030 12345678", "030/12345678", "0151 23456789",
              "+33 1 23 45 67 89", "01 23 45 67 89", "01.23.45.67.89", "+34 612 345 678", "612 345 678", "91 123 45 67", "+44 20 7946 0958",
              "020 7946 0958", "(020) 7946 0958", "07700 900123", "+4930123456", "+1 (345) 555-3341"]
    got = _masked(spark, [f"call {phone}, or 59.117.254.57 12" for phone in phones] + [f"{phone} 2020-02-29" for phone in phones])
    for i, phone in enumerate(phones):
        assert phone not in got[i].text and (got[i].n_phone, got[i].n_ip) == (1, 1), phone
        assert re.sub(r"\d", "9", got[i].text.split(",")[0]) == re.sub(r"\d", "9", f"call {phone}")
        assert (got[len(phones) + i].n_phone, got[len(phones) + i].n_date) == (1, 1), phone
    got = _masked(spark, [f"{phone} 4111 1111 1111 1111" for phone in phones if phone[0] in "+(0"])
    assert [r.text for r in got.values() if (r.n_phone, r.n_card) != (1, 1)] == []
    kept = ["01/02/2020x", "1.23", "12 345", "2020", "3.14159265358", "0.123456789", "a0301234567", "7 000 000 000"]
    assert [r.text for _, r in sorted(_masked(spark, kept).items())] == kept


def test_day_first_dates_and_account_numbers(spark):
    # Made-up accounts with right check digits.
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR14 2004 1010 0505 0001 3M02 606"]
    days = [f"{day:02}/{month:02}/{year}" for day in (13, 25, 31) for month in (1, 3, 12) for year in range(1950, 2050, 7)]
    months = [f"{month:02}/{day:02}/{year}" for day in (1, 12, 28) for month in (1, 3, 12) for year in range(1950, 2050, 7)]
    got = _masked(spark, [*(f"pay {a}, now" for a in accounts), " ".join(days + months), "DE88 3704 0044 0532 0130 00"])
    for k, account in enumerate(accounts):
        new = got[k].text.removeprefix("pay ").removesuffix(", now")
        assert new != account and got[k].n_iban == 1 and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", account)
        plain = new.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    found = got[3].text.split(" ")
    assert len(set(found)) == len(found) == got[3].n_date and not set(found) & set(days)
    assert all((int(text[:2]) > 12) == (k < len(days)) for k, text in enumerate(found))
    assert got[4].n_iban == 0
    assert _masked(spark, ["AB12 4111 1111 1111 1111"])[0].n_card == 1


def test_the_key_stands_in_no_plan(spark):
    masked = pseudonymise(spark.createDataFrame([(1, "59.117.254.57")], "doc_id long, text string"), "secret-of-this-test")
    masked.collect()
    assert "secret-of-this-test" not in masked._jdf.queryExecution().toString()
