"""Personal data in texts: patterns propose spans, checksums confirm them, and words
nearby raise or lower their score. Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.spans import count, found, listed, masked, merged, near_words, unused

#: Kinds in the order in which spans of one start are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "tax_id", "local_phone"]

_LOCAL = "A-Za-z0-9._%+-"
# Possessive quantifiers and the looks behind keep time linear in the text: a match
# starts where a run of its characters starts, or where the last match ended.
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Countries by the length of their account numbers, so that a word after a number is no part of it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_KNOWN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{size // 4 - 1}}}" + (f" ?[A-Z0-9]{{{size % 4}}}" if size % 4 else "")
    for size, countries in IBAN_LENGTHS.items())
_OTHER = rf"(?!{'|'.join(IBAN_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
IBAN = rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_KNOWN}|{_OTHER})(?![A-Za-z0-9])"
TAX_ID = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"(?<![0-9+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])"

#: Numbers from 0 to 255, leading zeros allowed.
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
PHONE_WORDS = r"\b(?:phone|tel|telephone|mobile|cell|call|fax|whatsapp)\b"
TAX_WORDS = r"\b(?:ssn|social security|tax id|taxpayer)\b"
#: Score from which a span without a checksum counts.
ENOUGH = 0.6


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def mod_97(iban: Column) -> Column:
    """The remainder that is 1 for a valid international bank account number."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4))

    def step(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step)


def _scored(text: Column, spans: Column, words: str, change: float) -> Column:
    """Spans with ``change`` added to the score where ``words`` stand nearby."""
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
        (s["score"] + F.when(near_words(text, s, words), change).otherwise(0.0)).alias("score"), s["match"].alias("match")))


def personal_spans(text: Column) -> Column:
    """All spans of personal data of a text, kind by kind."""
    length = lambda s: F.length(_digits(s["match"]))
    cards = F.filter(found(text, CARD, "card", 0.9), lambda s: length(s).between(14, 19) & F.call_function("luhn_check", _digits(s["match"])))
    return F.concat(
        found(text, EMAIL, "email", 0.9, "@"),
        F.filter(found(text, IP, "ip", 0.8, "."), lambda s: s["match"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        cards,
        _scored(text, F.filter(found(text, PHONE, "phone", 0.7, "+"), lambda s: length(s).between(10, 15)), PHONE_WORDS, 0.2),
        F.filter(found(text, IBAN, "iban", 0.95), lambda s: mod_97(s["match"]) == 1),
        F.filter(_scored(text, found(text, TAX_ID, "tax_id", 0.4, "-"), TAX_WORDS, 0.4), lambda s: s["score"] >= ENOUGH),
        F.filter(_scored(text, found(text, LOCAL_PHONE, "local_phone", 0.4), PHONE_WORDS, 0.3), lambda s: s["score"] >= ENOUGH))


def find_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the array ``personal``: start, end, kind, score and match of each span.

    Kinds: e-mail addresses, IPv4 addresses, payment cards (Luhn), international phone
    numbers, bank accounts (mod 97), and tax ids and local phone numbers where words
    nearby say so. Null and empty texts have none. Rows stay as they are; a column
    ``personal`` of ``docs`` is replaced.
    """
    return docs.withColumn("personal", personal_spans(F.coalesce(F.col(text_column), F.lit(""))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, such as ``<email>``.

    ``n_chars`` follows where there is one; null texts stay null.
    """
    [name] = unused(docs, "_spans")
    some = F.size(name) > 0
    spans = docs.withColumn(name, merged(personal_spans(F.coalesce("text", F.lit("")))))
    done = spans.withColumn("text", F.when(some, masked(F.col("text"), F.col(name))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.when(some, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return done.select(docs.columns)


def personal_data(spark, sf_dir: str) -> DataFrame:
    """Counts, digest and places of the personal data in each of ``documents``."""
    spans = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    base = F.filter("personal", lambda s: s["kind"].isin(KINDS[:4]))
    return spans.select("doc_id", "personal").select(
        "doc_id", *[count("personal", kind) for kind in KINDS[:4]],
        F.sha2(listed(base, KINDS), 256).alias("base_sha256"), listed(F.col("personal"), KINDS).alias("spans"))
