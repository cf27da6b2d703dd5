"""Synthetic training examples for a corpus without PII annotations.

Synthetic names and numbers are inserted into passages from the corpus, once after a cue phrase and
then again without one. Hard negatives (non-PII values in the same format) are inserted the same
way. From these the model learns the corpus's background text, the cues, and that an uncued mention
has the same label as the cued mention of that value.
"""

import random
from collections.abc import Iterator, Sequence

from tidewheel.llm.pii_patterns import Span

# Phrases that introduce each kind of PII, in English, German, French and Spanish.
CUES = {
    "name": (
        "my name is|Name:|Dear|Mr.|Mrs.|Ms.|Dr.|Prof.|signed by|written by|Regards,|Sincerely,|"
        "Herr|Frau|ich heiße|Monsieur|Madame|je m'appelle|Señor|Señora|me llamo"
    ),
    "phone": "call|call me at|phone|Phone:|Tel.|mobile|fax|Telefon|téléphone|teléfono",
    "card": "card|card number|credit card:|visa|mastercard|Kreditkarte|carte|tarjeta",
}
# Phrases that introduce non-PII values in the same format.
_NEGATIVE_CUES = {
    "name": "in|near|the|from|city of|visit|made in|Chapter|Version|Inc.|and|nach|dans|desde",
    "phone": "order|invoice|item|ISBN|serial|Ref.|total|No.|Bestellung|facture|pedido",
    "card": "order|order number|tracking number|serial|id|Ref.|Sendung|colis|envío",
}
# In these formats, # is a placeholder for a random digit.
_NUMBER_FORMATS = {
    "phone": "##########|### ### ####|###-####|0## #######|0# ## ## ## ##|0###/######|### ### ###",
    "card": "################|#### #### #### ####|####.####.####.####|####-######-#####",
}
_UNAMBIGUOUS_PHONE_FORMATS = "(###) ###-####|###-###-####|(0##) #### ####"
_NON_PII_NUMBER_FORMATS = (
    "19##|20##-##-##|##/##/20##|#.#|#.##.#|##,###.##|##:##|###|#####|19##-20##|9##.###.##.###|"
    "#.#.#.#.#|+#.##|+## ###|################|##A#F##C#E##B|X##-#Q|#RD"
)
_OBFUSCATED_EMAIL_FORMATS = (
    "{} [at] {} [dot] com|{}(at){}.org|{} (at) {} (dot) net|{}[at]{}.com"
)
# Space mentions apart so that one is not mistaken for the cue or continuation of another.
_MENTION_GAP_WORDS = 4


def generate_examples(
    passages: Sequence[str], count: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` texts with the spans of their inserted PII. The output is deterministic."""
    rng = random.Random(0)
    for i in range(count):
        words = passages[i % len(passages)].split(" ") if passages else []
        padding = [
            _random_word(rng) for _ in range(6 * _MENTION_GAP_WORDS - len(words))
        ]
        segments = [("", word, None) for word in words + padding]
        mentions = list(_generate_mentions(rng))
        positions = rng.sample(
            range(0, len(segments) + 1, _MENTION_GAP_WORDS), len(mentions)
        )
        for position, mention in sorted(zip(positions, mentions), reverse=True):
            segments.insert(position, mention)
        text, spans = "", []
        for cue, value, kind in segments:
            text += f"{cue} " if cue else ""
            if kind:
                spans.append((kind, len(text), len(text) + len(value.rstrip(".,"))))
            text += f"{value} "
        yield text.rstrip(" "), spans


def _generate_mentions(rng: random.Random) -> Iterator[tuple[str, str, str | None]]:
    """Yield (cue, value, kind) for an entity or hard negative, its repeats and an unrelated one."""

    def choose(options: str) -> str:
        return rng.choice(options.split("|"))

    def generate_number(formats: str) -> str:
        return "".join(
            str(rng.randrange(10)) if c == "#" else c for c in choose(formats)
        )

    value_type = choose("name|name|name|phone|card")
    kind = value_type if rng.random() < 0.5 else None
    if value_type == "name":
        names = [
            _random_word(rng, 3).capitalize()
            for _ in range(rng.choice((1, 1, 2, 2, 3)))
        ]
        value = " ".join(names)
        variants = [names[0], names[-1]]
    else:
        value = generate_number(_NUMBER_FORMATS[value_type])
        variants = ["".join(filter(str.isdigit, value))]
    cue = (
        choose(CUES[value_type])
        if kind
        else rng.choice(("", choose(_NEGATIVE_CUES[value_type])))
    )
    yield rng.choice((cue, cue.capitalize())), value + choose("||.|,"), kind
    for _ in range(rng.choice((0, 1, 2, 3, 4))):
        sentence_end = rng.choice(("", "", f"{_random_word(rng)}."))
        yield sentence_end, rng.choice([value, *variants]) + choose("||.|,"), kind
    if value_type == "name" and kind and rng.random() < 0.3:
        yield "", f"{'.'.join(names).lower()}@{_random_word(rng)}.com", "email"

    local_part = ".".join(_random_word(rng) for _ in range(rng.choice((1, 2))))
    yield rng.choice(
        [
            ("", generate_number(_UNAMBIGUOUS_PHONE_FORMATS), "phone"),
            ("", generate_number("+1 (###) ###-####|+44 ## #### ####"), "phone"),
            ("", generate_number("1##.##.1##.##"), "ip"),
            (
                "",
                choose(_OBFUSCATED_EMAIL_FORMATS).format(local_part, _random_word(rng)),
                "email",
            ),
            *[("", generate_number(_NON_PII_NUMBER_FORMATS), None)] * 4,
        ]
    )


def _random_word(rng: random.Random, min_length: int = 2) -> str:
    length = rng.randint(min_length, 9)
    letters = ("bcdfghjklmnprstvwz", "aeiou")
    return "".join(rng.choice(letters[i % 2]) for i in range(length))
