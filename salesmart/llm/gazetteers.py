"""Lowercase word lists for PII detection. Pass extended lists to support other languages."""

from dataclasses import dataclass

# Common given names and family names in English, German, French and Spanish.
GIVEN_NAMES = """
    alice ana andreas andrew anna anne antonio barbara carlos carmen catherine charles claire daniel david
    elizabeth emily emma françois hans isabel jacques james jane javier jean jennifer jessica john josé joseph juan
    julia jürgen karen klaus laura linda lucía luis manuel margaret maria maría marie mary matthew michael michel
    miguel monika nathalie patricia paul peter petra philippe pierre richard robert sabine sarah sophie stefan susan
    thomas ursula william wolfgang
"""
FAMILY_NAMES = """
    anderson becker bernard brown davis doe dubois durand fernández fischer garcia garcía gómez gonzález harris
    hernández hoffmann jackson johnson jones laurent lefebvre leroy lópez martin martínez meyer miller moore moreau
    müller pérez robinson rodríguez sánchez schmidt schneider schulz smith taylor thompson wagner weber williams
    wilson
"""

# Words indicating that a capitalised phrase names a place, organisation or document.
NON_PERSON_WORDS = """
    airport avenue bank church city college company county foundation general hospital inc institute lake license
    ltd museum national new north public river road saint san school south states street the united university
"""

STREET_TYPES = "ave avenue blvd boulevard court dr drive lane ln place rd road square st street way"

TOP_LEVEL_DOMAINS = (
    "at au be br ca ch co com de edu es eu fr gov in info io it jp mx net nl org uk us"
)

# Context words indicating that a number or address is a technical identifier rather than PII.
TECHNICAL_CUES = "build chapter figure invoice isbn issn item model order part release section serial sku version"

# Context words for each PII type.
PERSONAL_CUES = {
    "email": "contact correo courriel e-mail email mail mailto reach write",
    "ip": "address client host ip logged login visitor",
    "card": "amex card carte karte kreditkarte mastercard payment tarjeta visa",
    "phone": "call cell fax mobile phone reach tel telefon téléphone teléfono",
    "ssn": "security social ssn taxpayer",
    "address": "address adresse deliver dirección live lives living resides ship",
    "name": "dear dr frau herr madame monsieur mr mrs ms name patient prof regards señor señora signed sincerely",
}


@dataclass(frozen=True)
class Gazetteer:
    given_names: tuple[str, ...] = tuple(GIVEN_NAMES.split())
    family_names: tuple[str, ...] = tuple(FAMILY_NAMES.split())
    non_person_words: tuple[str, ...] = tuple(NON_PERSON_WORDS.split())
    street_types: tuple[str, ...] = tuple(STREET_TYPES.split())
    top_level_domains: tuple[str, ...] = tuple(TOP_LEVEL_DOMAINS.split())
