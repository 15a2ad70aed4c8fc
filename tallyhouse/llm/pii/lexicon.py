"""Lowercase word lists used to classify tokens in and around PII spans."""

# Context words that signal PII, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau mme monsieur madame sr sra".split(),
    "naming": "name dear regards sincerely signed nom nombre".split(),
    "phone": "phone tel telephone mobile call fax telefon telefono".split(),
    "account": "iban account konto compte cuenta".split(),
    "national_id": "ssn passport".split(),
    "birth": "born birth birthday dob geboren naissance nacimiento".split(),
    "password": "password passwd pwd passwort passphrase".split(),
    "secret": "token secret key api_key apikey bearer".split(),
    "spelt_out": ["dot"],
}

# Common given names in the same languages.
GIVEN_NAMES = (
    "james john robert michael william david richard thomas daniel paul peter mary patricia "
    "jennifer linda elizabeth susan sarah emma laura alice jane anna maria hans klaus stefan "
    "andreas wolfgang ursula monika sabine jean pierre michel philippe jacques marie sophie "
    "isabelle nathalie juan carlos manuel antonio javier miguel carmen isabel lucia"
).split()

STREET_WORDS = (
    "street st road rd avenue ave lane drive boulevard rue calle avenida platz".split()
)
MONTHS = (
    "january february march april may june july august september october november december"
).split()
TOP_LEVEL_DOMAINS = "com org net edu gov io info".split()

# Words that are not names but are often capitalised at the start of a sentence or in a heading.
COMMON_WORDS = (
    "the of and to a an in is are that it for was with as on by from this these but or if when "
    "while after before since then there here we you he she they our your his her their my all "
    "not no yes hello hi thanks please ask contact meet see today yesterday "
    "der die und das mit den im auf nicht ein ist "
    "la le et les des en un une du que el y los se para"
).split()

# Words that mark a capitalised phrase as the name of a place, organisation or document.
PLACE_NAME_PREFIXES = (
    "new north south east west united san santa saint lake mount great general".split()
)
ORGANIZATION_NOUNS = (
    "university college school institute company corporation inc ltd gmbh group bank foundation "
    "council committee court ministry department union party museum library hospital church "
    "city county state states kingdom republic river island ocean park times news press "
    "public national international license licence commons software policy act rights reserved"
).split()

WORD_CLASSES = CUES | {
    "at": ["at"],
    "common": COMMON_WORDS,
    "opener": PLACE_NAME_PREFIXES,
    "public": ORGANIZATION_NOUNS,
    "given_name": GIVEN_NAMES,
    "street": STREET_WORDS,
    "month": MONTHS,
    "domain": TOP_LEVEL_DOMAINS,
}
