"""Synthetic training examples for the secret tagger: random credentials to inject into real, unlabelled texts.

All values are randomly generated on demand, so none is a real credential. Hard negatives (non-secrets that resemble
secrets) are injected too, forcing the tagger to use both a string's shape and its context.
"""

import string
import uuid
from collections.abc import Callable, Iterator
from random import Random

_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"
_HEX = string.digits + "abcdef"

# Common config keys and variable names for credentials and for non-secret values.
SECRET_NAMES = """password passwd pwd pass passphrase db_pass smtp_pwd secret client_secret secret_key
    aws_secret_access_key token auth_token access_token api_key access_key private_key signing_key license_key
    encryption_key credential credentials auth session_key""".split()
NON_SECRET_NAMES = """id request_id user_id uuid name username host url path file version build checksum etag color
    timeout port email phone date title class encoding model order""".split()
# Service-specific API key prefixes.
KEY_PREFIXES = "ghp_ gho_ github_pat_ glpat- sk- sk_live_ rk_live_ xoxb- xoxp- AIza hf_ npm_ pypi- SG.".split()

ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name} = '{value}';",
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}={value}",
    "--{name} {value}",
    "<{name}>{value}</{name}>",
    'set("{name}", "{value}")',
    "https://{word}.example.com/v1?{name}={value}&page=2",
)
PROSE_TEMPLATES = ("{value}", "the {name} is {value}")
SECRET_TEMPLATES = (
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://{word}:{value}@db.example.com:5432/{word}",
    "https://{word}:{value}@example.org/{word}",
    "the password is {value}",
)


def generate_snippets(rng: Random, words: list[str]) -> Iterator[tuple[str, str, str]]:
    """Yield ``(prefix, secret, suffix)`` snippets indefinitely. The secret is empty for negative examples."""

    def pick_word() -> str:
        return rng.choice(words or NON_SECRET_NAMES)

    def render_template(template: str, names: list[str]) -> tuple[str, str]:
        name = rng.choice(names)
        name = rng.choice(
            [
                name,
                name,
                name.upper(),
                name.replace("_", "-"),
                name.title().replace("_", ""),
            ]
        )
        prefix, suffix = template.format(name=name, word=pick_word(), value="\0").split(
            "\0"
        )
        return prefix, suffix

    while True:
        draw = rng.random()
        if draw < 0.45:
            prefix, suffix = render_template(
                rng.choice([*ASSIGNMENT_TEMPLATES, *PROSE_TEMPLATES * 3]),
                NON_SECRET_NAMES,
            )
            yield prefix + _random_hard_negative(rng, pick_word) + suffix, "", ""
        elif draw < 0.55:
            yield rng.choice(["{}", "a {}", "the {}", "the {} is"]).format(
                rng.choice(SECRET_NAMES)
            ), "", ""
        elif draw < 0.58:
            pem_label = rng.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY"
            lines = [
                _random_string(rng, _BASE64, 64, 64) for _ in range(rng.randint(1, 4))
            ] + [_random_base64(rng)]
            yield f"-----BEGIN {pem_label}-----\n", "\n".join(
                lines
            ), f"\n-----END {pem_label}-----"
        elif draw < 0.68:
            yield "", _random_prefixed_key(rng), ""
        else:
            prefix, suffix = render_template(
                rng.choice(ASSIGNMENT_TEMPLATES + SECRET_TEMPLATES), SECRET_NAMES
            )
            yield prefix, rng.choice(
                [
                    _random_prefixed_key(rng),
                    _random_plain_key(rng),
                    _random_password(rng, pick_word),
                ]
            ), suffix


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))


def _random_base64(rng: Random) -> str:
    return _random_string(rng, _BASE64, 22, 60) + "=" * rng.randint(0, 2)


def _random_prefixed_key(rng: Random) -> str:
    """Generate a key recognisable by its format alone: a service-prefixed API key or a signed JWT."""
    if rng.random() < 0.2:
        return ".".join(
            prefix + _random_string(rng, _URL_SAFE, 20, 60)
            for prefix in ("eyJ", "eyJ", "")
        )
    return rng.choice(KEY_PREFIXES) + _random_string(
        rng, rng.choice([_ALPHANUMERIC, _URL_SAFE]), 20, 48
    )


def _random_plain_key(rng: Random) -> str:
    alphabet = rng.choice(
        [
            _ALPHANUMERIC,
            _URL_SAFE,
            _HEX,
            _HEX.upper(),
            string.ascii_uppercase + string.digits,
        ]
    )
    return (
        _random_base64(rng)
        if rng.random() < 0.25
        else _random_string(rng, alphabet, 16, 48)
    )


def _random_password(rng: Random, pick_word: Callable[[], str]) -> str:
    stem = rng.choice([pick_word(), pick_word().title()]) + rng.choice(
        ["", "", *"!#_-"]
    )
    return rng.choice(
        [
            f"{stem}{rng.randint(1, 9999)}",
            _random_string(rng, _ALPHANUMERIC + "!#$%*", 8, 20),
        ]
    )


def _random_hard_negative(rng: Random, pick_word: Callable[[], str]) -> str:
    def join_random_ints(count: int, separator: str, limit: int) -> str:
        return separator.join(str(rng.randrange(limit)) for _ in range(count))

    return rng.choice(
        [
            str(uuid.UUID(int=rng.getrandbits(128))),
            _random_string(rng, _HEX, 6, 12),
            _random_string(rng, string.digits, 2, 18),
            join_random_ints(4, ".", 256),
            f"v{join_random_ints(3, '.', 20)}-rc{rng.randint(1, 5)}",
            f"20{join_random_ints(3, '-', 29)}T{join_random_ints(3, ':', 60)}Z",
            pick_word(),
            pick_word()
            + "".join(pick_word().title() for _ in range(rng.randint(1, 4)))
            + rng.choice(["", "", "2", "64"]),
            "_".join(pick_word().upper() for _ in range(3)),
            f"/{pick_word()}/{pick_word()}/{pick_word()}_{rng.randint(1, 2030)}.{rng.choice(['txt', 'py', 'mp4', 'tar.gz'])}",
            f"https://www.example.com/{pick_word()}/{pick_word()}-{pick_word()}-{rng.randint(1, 99999)}",
            f"{pick_word()}{rng.choice(['', '.', '_'])}{rng.randint(1, 99)}@{pick_word()}.example.com",
        ]
    )
