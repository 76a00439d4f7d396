"""Normalize text so that obfuscated spellings of a word map to the same canonical form."""

import re
import unicodedata

# Maps Cyrillic, Greek and other homoglyphs to the Latin letters they resemble.
HOMOGLYPHS = dict(
    pair
    for pairs in (
        "аa вb еe кk мm нh оo рp сc тt уy хx ѕs іi јj һh ԁd ԛq ԝw",
        "αa βb εe ιi κk νv οo ρp τt υu χx ωw Ζz Ηh Μm Νn Υy",
        "ıi łl øo đd ɑa ɡg",
    )
    for pair in pairs.split()
)
# Leetspeak substitutions. A 1 can mean i or l, so both letters normalize to i.
SUBSTITUTES = str.maketrans("0134578@$", "oieastbas")

HAS_SUBSTITUTE = re.compile("[0-9@$]")
NUMBER_OR_MENTION = re.compile(r" (?:[0-9@$]+(?= )|@)")


class TextNormalizer(dict):
    """Converts text to its canonical form. Acts as a translation table that caches each code point's result."""

    def __missing__(self, code_point: int) -> str:
        normalized = ""
        for nfkc_char in unicodedata.normalize("NFKC", chr(code_point)):
            for char in HOMOGLYPHS.get(nfkc_char, nfkc_char.casefold()):
                category = unicodedata.category(char)
                if char.isalnum() or char in "@$" or category == "Mc":
                    normalized += HOMOGLYPHS.get(char, char)
                elif category not in ("Mn", "Me", "Cf"):
                    normalized += " "
        self[code_point] = normalized.replace("l", "i")
        return self[code_point]

    def words(self, text: str) -> list[str]:
        """Split ``text`` into case-folded words, replacing homoglyphs and leetspeak.

        Invisible characters and leftover combining marks are removed, but accented letters are kept because they
        distinguish words. Numbers are not obfuscated words and are dropped, as is the leading ``@`` of a mention.
        """
        normalized = unicodedata.normalize("NFC", text).translate(self)
        if HAS_SUBSTITUTE.search(normalized):
            normalized = NUMBER_OR_MENTION.sub(" ", f" {normalized} ").translate(
                SUBSTITUTES
            )
        return normalized.split()
