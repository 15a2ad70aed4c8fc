"""Synthetic labelled sentences used to train the built-in span model.

All names, numbers and credentials are randomly generated. Half of the inserted values are hard
negatives: versions, prices, dates, order numbers, checksums and numbers that fail validation.
"""

import re
from collections.abc import Iterator
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from tallyhouse.llm.common import prose
from tallyhouse.llm.pii import lexicon
from tallyhouse.llm.pii.patterns import Span, extract_digits, luhn_sum

# Template syntax: « and » delimit the span. `#` is a digit, `^` an uppercase letter, `~` a lowercase
# letter, `{a|b}` a choice and `{name}` a word from that class or a value from `_fill_slot`.
_CARD_TEMPLATE = "{################|#### #### #### ####|####-####-####-####|#### ###### #####|###############}"
_KEY_CUES = "{{secret}|{Secret}|{SECRET}|{password}|{Password}}"
_PII_TEMPLATES = {
    "email": (
        "{|Mail: |write to }«{~~~~|~~~.~~~~~|~~~~.##|~~~_~~~#|{word}}@"
        "{~~~~~|~~~~#.~~~~~|~~~-~~~~}.{domain}»",
        "«{~~~~~|~~~.~~~~} {at|[at]|(at)} ~~~~~ {dot|[dot]|(dot)} {domain}»",
    ),
    "ip": (
        "{|host |from }«{octet}.{octet}.{octet}.{octet}»",
        "«{2001|fe80}:{hex4}:{hex4}:{{hex4}:{hex4}:{hex4}|}:{hex4}:{hex4}»",
    ),
    "card": ("{||card |Visa: }«" + _CARD_TEMPLATE + "»",),
    "phone": (
        "{||{phone} }«{+# (###) ###-####|+# ### ### ####|+## ## #######|+###########}»",
        "{|{phone}: |{Phone} }«{(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##}»",
        "{{phone}|{Phone}}{:|| me on|.} «{###-####|0### #######|##########|### ### ###}»",
    ),
    "name": (
        "{Title}{.|} «{{Word}|{Word} {Word}|{Given_name} {Word}}»",
        "«{Given_name} {|||^. }{Word}»",
        "{||{Common} }«{Word} {|||||^. |{Word} }{|||||||{Word}-|O'}{Word}»",
        "{word} «{Word} {Word}» {word}",
        "{{Naming}{:|,|}|my name is} «{{Given_name}|{Word}} {Word}»",
    ),
    "address": (
        "{|at }«{#|##|###|####} {Word} {|{Word} }{Street}»",
        "«{## rue {Word}|Calle {Word} ##}»",
    ),
    "account": (
        "{|IBAN |{account}: }«{^^## #### #### #### #### ##|^^####################}»",
        "{|IBAN |{Account}: }«^^## {^^^^ #### #### #### ##|^^^^ #### #### ##|"
        "#### #### #### #### {#^##|####|^###} {###|####}}»",
        "{{account}|{Account}}{:| number| no.} «{########|##########}»",
    ),
    "national_id": (
        "{|SSN |{national_id}: }«###-##-####»",
        "{{national_id}|{National_id}}{:| number} «{#########|^########}»",
    ),
    "birth_date": (
        "{{birth}|{Birth}}{:| on|} «{19##-0#-1#|0#/1#/19##|1#.0#.19##|1# {Month} 19##}»",
        "born {on |}«{Month} 1#, 19##»",
    ),
    "secret": (
        _KEY_CUES + '{ = |=|: }"«{{hex32}|{hex40}|{HEX40}|{code32}|{code10}}»"',
        _KEY_CUES + "{ = |=|: | is | }«{{hex40}|{hex18}|{code32}|{code10}|^~~~~~##}»",
        _KEY_CUES + "{ = |=|: | }«eyJ{code32}.eyJ{code32}.{code10}-{code32}»",
        "{{password}|{Password}}{ = |=|: }«{{word}|{word}{word}|{Word}|{word}-{word}-{word}}»",
        "«{{AKIA|ASIA}{CODE16}|{ghp_|sk-|xoxb-|AIza|eyJ}{code32}}»",
    ),
}
_NEGATIVE_TEMPLATES = (
    "{Version|version|v|^^ ^^-^^|{Word}} {#|#.#|#.#.#|#.##.#}",
    "{in|since|(c)|{Word}} {19##|20##|20##-20##}{| {Word}| {Word} {Public}}",
    "{{Common} {Word}|{Word} {Common}|{Word}, {Word}|{Word} {Common} {Word}|{word} {Word} {word}}",
    "{|the }{{Word} {Public}|{Word} {Word} {Public}|{Public} {Word}|{Opener} {Word}}",
    "{|the |^^^ }{{Opener}|{Public}|{Word}} {Public} {Public}",
    "{{WORD} {WORD} {WORD}|{Word} {Word} {Word} {Word} {Word} {Word}}",
    "{stutter}",
    "{Word}. {{Word}|{Common}}{.|.|,|!} {Word}. {Word} {word}, {Word} {common} {word}",
    "{word}{.|?}{ |\n}{Word} {word} {word}. {Word}, {word} {common}.{ |\n}{Word}. {Word} {common}",
    "{word} at {word} {word} {{street}|{month}|{domain}|{public}|{opener}|at}",
    "{word}{***|$$$|&&&|,} {word}{%%%|&&&|.} {{word}|{street}|{domain}}",
    "{20##-0#-1#|0#/1#/20##|1# {Month} 20##|{Month} 1#, 20##|##:##|##:##:##}",
    "{$|}{#|##|###|#,###|##.##|#,###,###|###.###}{|%| {word}}",
    "{|order |no. |ref }{#####|########|##########|#############|###-#-##-######-#}",
    "{## ## ### #|#, ##, ###|### - ###|(#)|[##]|#.#.#.#.#|+##|#### ####}",
    "{9##.{octet}.{octet}.{octet}|{octet}.{octet}.3##.{octet}|{octet}.4##.{octet}.8##}",
    "{|commit |sha }{{hex32}|{hex40}|{hex4}|^#|~~#|{code32}|{CODE24}}",
    "{{title}|{naming}|{phone}|{secret}|{birth}|{account}|dot}{|.|,} {{word}|{word} {word}}",
    "{{password}|{Password}}{|.|,| is| for} {word}",
    "{{secret}|{phone}|{birth}|{account}|{naming}}. {Word} {word}",
    "{{Title}|{Naming}|{Given_name}|{given_name}|{Secret}} {word}",
    _CARD_TEMPLATE,
)
_SUFFIXES = (
    "",
    "",
    "",
    "",
    ".",
    ".",
    ",",
    "!!",
    "\n",
    ".\n",
    " |",
    ")",
    "***",
    "%%%",
    ";",
)


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` short texts, each with its labelled PII spans."""
    rng = Random(seed)
    templates = [
        (kind, template)
        for kind, group in (_PII_TEMPLATES | {None: _NEGATIVE_TEMPLATES}).items()
        for template in group
    ]
    for _ in range(count):
        text, spans = _generate_filler(rng), []
        for _ in range(rng.choice((1, 2, 2))):
            kind, template = rng.choice(templates)
            snippet = _expand_template(template, rng)
            if _CARD_TEMPLATE in template:
                snippet = _with_check_digit(snippet, valid=kind is not None)
            if kind:
                start = snippet.index("«")
                end = snippet.index("»") - 1
                spans.append(Span(kind, len(text) + start, len(text) + end))
            text += re.sub("[«»]", "", snippet) + rng.choice(_SUFFIXES)
            # Lowercase filler that directly follows a word, or the pair would look like a name.
            text += " " + (
                _generate_filler(rng).lower()
                if text[-1].isalpha()
                else _generate_filler(rng)
            )
        yield text, spans


def _generate_filler(rng: Random) -> str:
    apply_case = rng.choice((str, str, str, str.capitalize, str.capitalize, str.upper))
    filler = apply_case(prose.words(rng, 0, 3))
    return filler + rng.choice(_SUFFIXES) + " " if filler else ""


def _expand_template(template: str, rng: Random) -> str:
    while "{" in template:
        template = re.sub(
            r"\{([^{}]*)\}", lambda match: _fill_slot(match[1], rng), template
        )
    alphabets = {"#": digits, "^": ascii_uppercase, "~": ascii_lowercase}
    return re.sub("[#^~]", lambda match: rng.choice(alphabets[match[0]]), template)


def _fill_slot(slot: str, rng: Random) -> str:
    if "|" in slot:
        return rng.choice(slot.split("|"))
    name = slot.lower()
    if match := re.fullmatch(r"(hex|code)(\d+)", name):
        alphabet = digits + ("abcdef" if match[1] == "hex" else ascii_letters)
        value = "".join(rng.choices(alphabet, k=int(match[2]) - 1)) + "#"
    elif name == "stutter":
        return " ".join([_fill_slot("Word", rng)] * rng.randint(2, 4))
    elif name == "octet":
        value = str(rng.randrange(256))
    else:
        value = (
            prose.word(rng)
            if name == "word"
            else rng.choice(lexicon.WORD_CLASSES[name])
        )
    return (
        value.upper()
        if slot.isupper()
        else value.capitalize() if slot[0].isupper() else value
    )


def _with_check_digit(snippet: str, valid: bool) -> str:
    checksum = -luhn_sum(extract_digits(snippet)[:-1] + "0") + (0 if valid else 3)
    return re.sub("[0-9](?=[^0-9]*$)", str(checksum % 10), snippet)
