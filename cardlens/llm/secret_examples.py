"""Synthetic training data for the secret tagger.

No labelled corpus of real credentials is available. This module generates phrases containing random fake credentials
or harmless look-alikes (hard negatives) and inserts them into passages from the corpus to be scanned.
"""

import random
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# In templates, {name} expands to an entry of PLACEHOLDER_CHOICES, and {name:8-20} to 8-20 characters of an alphabet.
ALPHABETS = {
    "lower": ascii_lowercase,
    "upper": ascii_uppercase,
    "digits": digits,
    "hex": digits + "abcdef",
    "caps": ascii_uppercase + digits,
    "alnum": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "urlsafe": ascii_letters + digits + "-_",
    "signs": "!#$%&*",
}
PLACEHOLDER_CHOICES = {
    "word": (
        "{lower:2-10}",
        "{lower:2-6}",
        "{upper:1-1}{lower:2-9}",
        "{lower:10-24}",
        "{upper:2-12}",
    ),
    "host": (
        "{lower:3-9}.example.com",
        "db{digits:1-2}.{lower:4-8}.example",
        "localhost",
    ),
    "is": ("=", " = ", ": ", " := ", " => "),
    "secret_name": tuple(
        "password passwd pwd pass passphrase secret token api_key apikey access_key secret_key private_key auth "
        "credentials client_secret DB_PASS SECRET_KEY AUTH_KEY aws_secret_access_key X-Api-Key".split()
    ),
    "plain_name": tuple(
        "name user id title color version path host port type value class count file {word}".split()
    ),
    # Keys with a provider-specific prefix, which are secrets regardless of context.
    "issued_key": (
        "ghp_{alnum:36-36}",
        "gho_{alnum:36-36}",
        "github_pat_{alnum:22-22}_{alnum:40-59}",
        "glpat-{alnum:20-20}",
        "xoxb-{digits:10-13}-{digits:10-13}-{alnum:24-24}",
        "sk_live_{alnum:24-32}",
        "sk-{alnum:32-48}",
        "AIza{urlsafe:35-35}",
        "ASIA{caps:16-16}",
        "npm_{alnum:36-36}",
        "hf_{alnum:34-34}",
        "eyJ{alnum:17-33}.eyJ{alnum:20-60}.{urlsafe:43-43}",
    ),
    "key": (
        "{alnum:16-48}",
        "{base64:40-40}",
        "{base64:22-42}==",
        "{urlsafe:24-44}",
        "{hex:16-40}",
        "{issued_key}",
    ),
    "password": (
        "{alnum:8-16}",
        "{lower:4-9}{digits:1-4}",
        "{upper:1-1}{lower:3-8}{digits:1-4}",
        "{alnum:4-8}{signs:1-1}{alnum:3-8}",
        "{lower:1-3}{digits:1-1}{lower:2-3}{digits:1-1}{alnum:2-6}",
    ),
    "value": ("{key}", "{password}"),
    "identifier": (
        "{lower:3-7}{upper:1-1}{lower:3-8}",
        "{lower:3-7}{upper:1-1}{lower:3-8}{upper:1-1}{lower:3-8}{upper:1-1}{lower:3-8}",
        "{upper:1-1}{lower:3-8}{upper:1-1}{lower:3-8}{digits:0-2}",
        "{lower:3-8}_{lower:3-8}",
        "{upper:3-8}_{upper:3-8}",
        "{lower:2-7}{digits:1-4}",
    ),
    "harmless": (
        "{word}",
        "{identifier}",
        "{identifier}",
        "{digits:1-19}",
        "{digits:1-3}.{digits:1-3}.{digits:1-3}.{digits:1-3}",
        "{digits:4-4}-{digits:2-2}-{digits:2-2}T{digits:2-2}:{digits:2-2}:{digits:2-2}Z",
        "+{digits:1-2} ({digits:3-3}) {digits:3-3}-{digits:4-4}",
        "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
        "#{hex:6-6}",
        "v{digits:1-2}.{digits:1-2}.{digits:1-2}",
        "{lower:3-14}.{digits:0-3}{lower:0-6}@{host}",
        "https://{host}/{lower:3-8}/{identifier}?page={digits:1-3}",
        "/{lower:3-5}/{identifier}/{identifier}.{lower:2-4}",
        "{word}{signs:1-3}",
    ),
}
# The markers « and » delimit the secret in each template.
SECRET_TEMPLATES = (
    "«{issued_key}»",
    "«{issued_key}»",
    '{plain_name}{is}"«{issued_key}»"',
    "{secret_name}{is}«{value}»",
    '{secret_name}{is}"«{value}»"',
    "{secret_name}{is}'«{value}»';",
    '"{secret_name}": "«{value}»",',
    "export {secret_name}=«{value}»",
    "--{secret_name} «{value}»",
    "<{secret_name}>«{value}»</{secret_name}>",
    "the {secret_name} is «{value}»",
    "my {secret_name} is «{value}».",
    "{word} password is «{password}»",
    "Authorization: Bearer «{key}»",
    "Authorization: Basic «{base64:18-38}==»",
    "{lower:4-9}://{lower:3-8}:«{password}»@{host}:{digits:4-4}/{lower:3-8}",
    "-----BEGIN {upper:0-3} PRIVATE KEY-----\n«{base64:64-64}\n{base64:64-64}\n{base64:20-60}=»\n-----END",
)
NON_SECRET_TEMPLATES = (
    "{harmless}",
    "{harmless}, {harmless}.",
    "{plain_name}{is}{harmless}",
    '{plain_name}{is}"{harmless}"',
    '"{plain_name}": "{harmless}",',
    "the {plain_name} is {harmless}",
    "{word} is {identifier}",
    "the {secret_name} is {word} {word}.",
    "{secret_name} {word} {word}",
    '{secret_name}{is}os.environ["{upper:3-8}_{upper:3-8}"]',
    "{secret_name}{is}{lower:3-8}_{lower:3-8}()",
    '{secret_name}{is}""',
    "{secret_name}{is}None",
    "{identifier}.{identifier}({identifier}, {digits:1-3});",
    "{lower:4-9}://{host}:{digits:4-4}/{lower:3-8}",
    "commit {hex:7-12}",
)

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?::(\d+)-(\d+))?\}")


def fill(template: str, rng: random.Random) -> str:
    """Replace every placeholder in ``template`` with a random value."""

    def expand_placeholder(match: re.Match) -> str:
        name, min_length, max_length = match.groups()
        if min_length is None:
            return fill(rng.choice(PLACEHOLDER_CHOICES[name]), rng)
        return "".join(
            rng.choices(
                ALPHABETS[name], k=rng.randint(int(min_length), int(max_length))
            )
        )

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)


def example(passage: str, rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """Insert a generated phrase into an excerpt of ``passage``. Return the text and the secret's span, if any."""
    words = passage.split(" ") if passage else [fill("{word}", rng) for _ in range(12)]
    excerpt_start, insert_at, excerpt_end = sorted(
        rng.randint(0, len(words)) for _ in range(3)
    )
    separator = rng.choice("  \n")
    before = " ".join(words[excerpt_start:insert_at]) + separator
    after = separator + " ".join(words[insert_at:excerpt_end])
    phrase = fill(rng.choice(rng.choice((SECRET_TEMPLATES, NON_SECRET_TEMPLATES))), rng)
    if "«" not in phrase:
        return before + phrase + after, []
    prefix, secret, suffix = re.split("[«»]", phrase)
    start = len(before + prefix)
    return before + prefix + secret + suffix + after, [(start, start + len(secret))]
