"""Gazetteers for the PII labelers. They need not be exhaustive, as each contributes one vote."""


def _to_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = _to_word_set("""
    alice ana andreas anna anne antonio barbara bob carlos carmen charles claire daniel david
    elizabeth emily emma francisco hans isabel jacques james jane javier jean jennifer jessica john
    josé joseph juan julia karen klaus laura linda lisa lucía manuel maria marie mary maría matthew
    michael michel monika nathalie patricia paul peter pierre richard robert sabine sarah sophie
    stefan susan thomas ursula william wolfgang
    """)
SURNAMES = _to_word_set("""
    anderson becker bernard davis doe dubois dupont durand fernández fischer garcia garcía gonzález
    hoffmann jackson johnson jones lefebvre leroy lópez martin martínez meyer miller moore moreau
    müller pérez rodríguez schmidt schneider schulz smith sánchez taylor thompson wagner weber
    williams wilson
    """)
STREET_TYPES = _to_word_set(
    "ave avenue blvd boulevard court drive lane rd road square st street way"
)
TOP_LEVEL_DOMAINS = _to_word_set(
    "au ca ch cn co com de edu es eu fr gov info io jp net nl org ru uk us"
)
IBAN_COUNTRIES = _to_word_set(
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE TR"
)

# Prefixes of card numbers, international phone numbers and API keys for public services.
CARD_PREFIXES = (
    "22",
    "27",
    "30",
    "34",
    "35",
    "36",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6",
)
DIALLING_CODES = tuple(
    prefix + code
    for prefix in ("+", "00")
    for code in "1 7 31 32 33 34 39 41 43 44 49 52 55 61 81 86 91".split()
)
KEY_PREFIXES = tuple(
    "AIza AKIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-".split()
)

# IP addresses that are not PII: unspecified, loopback, link-local and subnet masks.
NON_PERSONAL_IP_PREFIXES = ("0.", "127.", "169.254.", "255.")

# Context keywords that indicate each PII type, followed by keywords that indicate a non-PII value.
CUES = {
    "email": _to_word_set("contact correo courriel email mail reach write"),
    "ip": _to_word_set("address client host ip login server"),
    "card": _to_word_set("amex card carte credit debit karte mastercard tarjeta visa"),
    "phone": _to_word_set(
        "call cell fax mobile phone tel telefon telephone teléfono téléphone"
    ),
    "national_id": _to_word_set("security social ssn taxpayer"),
    "iban": _to_word_set("account bank compte cuenta iban konto"),
    "secret": _to_word_set("apikey bearer credential key passwd password secret token"),
    "name": _to_word_set(
        "dear dr frau herr madame monsieur mr mrs ms name prof regards señor señora"
    ),
    "address": _to_word_set("address adresse dirección live lives ship"),
}
COUNTER_CUES = _to_word_set(
    "build checksum commit invoice isbn order serial sha tracking version"
)
