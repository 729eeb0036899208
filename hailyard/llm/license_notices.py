"""Notice templates for each license family, and synthetic labelled paragraphs generated from them."""

import random
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

UNKNOWN = "unknown"


class LicenseFamily(NamedTuple):
    """A license family's `terms`, its common `names`, and boilerplate `sentences` from its text or header."""

    terms: str
    names: tuple[str, ...]
    sentences: tuple[str, ...] = ()

    @property
    def templates(self) -> tuple[str, ...]:
        """All names and boilerplate sentences. A paragraph must match one to count as a notice of this family."""
        return self.names + self.sentences


# Ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    UNKNOWN,
    "proprietary",
)

# Common names of public licenses, and sentences from their published texts.
FAMILIES = {
    "public-domain": LicenseFamily(
        "public-domain",
        ("CC0", "CC0 1.0 Universal", "Unlicense", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
            "Dedicated to the public domain.",
        ),
    ),
    "mit": LicenseFamily(
        "permissive",
        (
            "MIT License",
            "License: MIT",
            "SPDX-License-Identifier: MIT",
            "Expat License",
        ),
        (
            "Licensed under MIT.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction.",
        ),
    ),
    "bsd": LicenseFamily(
        "permissive",
        (
            "BSD License",
            "BSD 2-Clause",
            "BSD 3-Clause",
            "BSD-style license",
            "License: BSD",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met.",
        ),
    ),
    "isc": LicenseFamily(
        "permissive",
        ("ISC License", "License: ISC", "SPDX-License-Identifier: ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted.",
        ),
    ),
    "apache": LicenseFamily(
        "permissive", ("Apache License", "Apache-2.0", "Apache Software License")
    ),
    "cc-by": LicenseFamily("permissive", ("CC BY", "Creative Commons Attribution")),
    "cc-by-sa": LicenseFamily(
        "copyleft", ("CC BY-SA", "Creative Commons Attribution-ShareAlike")
    ),
    "cc-by-nc": LicenseFamily(
        "non-commercial",
        ("CC BY-NC", "CC BY-NC-SA", "Creative Commons Attribution-NonCommercial"),
    ),
    "cc-by-nd": LicenseFamily(
        "proprietary", ("CC BY-ND", "Creative Commons Attribution-NoDerivatives")
    ),
    "mpl": LicenseFamily("copyleft", ("Mozilla Public License", "MPL-2.0")),
    "gpl": LicenseFamily(
        "copyleft", ("GNU General Public License", "GNU GPL", "GPL", "GPLv2", "GPLv3")
    ),
    "lgpl": LicenseFamily(
        "copyleft", ("GNU Lesser General Public License", "GNU LGPL", "LGPL", "LGPLv3")
    ),
    "agpl": LicenseFamily(
        "copyleft", ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3")
    ),
    "all-rights-reserved": LicenseFamily(
        "proprietary",
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}

# A notice of an unknown license has no template, so it must contain at least one of these keywords.
LICENSING_WORDS = frozenset(
    {"license", "licensed", "copyright", "rights", "permission", "redistribution"}
)

_NOTICE_TEMPLATES = (
    "Licensed under the {name}{version}.",
    "Licensed under {name}{version}.",
    "This work is licensed under the {name}{version}.",
    "This work is licensed under a {name}{version} International License.",
    "Released under the {name}{version}.",
    "Distributed under the terms of the {name}{version}.",
    "The text is available under the {name}{version}; additional terms may apply.",
    "Use of this source code is governed by the {name}{version} that can be found in the LICENSE file.",
    "You can redistribute it and/or modify it under the terms of the {name}{version} or any later version.",
    "Licensed under the {name}{version}; you may not use this file except in compliance with the License.",
    "SPDX-License-Identifier: {name}{version}",
    "License: {name}{version}",
)
_VERSIONS = (
    "",
    "",
    " 1.0",
    " 2.0",
    " 3.0",
    " 4.0",
    ", version 2",
    ", Version 2.0",
    ", version 3",
)
_UNKNOWN_NAMES = (
    "{} License",
    "{} Public License",
    "{} Software License",
    "{} Community License Agreement",
)

# Synthetic sentences that share vocabulary with license notices but are not notices.
_HARD_NEGATIVES = (
    "She renewed her driving license before the trip.",
    "The bar lost its license to sell alcohol under the new law.",
    "A license to hunt costs ten dollars, and a marriage license twenty.",
    "The police noted the license plate, and the doctor's license was revoked.",
    "He is a licensed electrician and this work is his first.",
    "They studied at MIT and moved to Boston in 2004.",
    "Der Zug kommt mit Verspätung, alle Gäste warten.",
    "Mit dem Rad ist sie schneller als mit der Bahn.",
    "The Apache web server was released in 1995, version 2.0 followed.",
    "A gnu is an antelope that the general public rarely sees.",
    "All seats are reserved, and the rights to the film were sold.",
    "The prisoner was released under the terms of the treaty.",
    "Please cc me by Friday, the creative team in NC needs the file.",
    "Permission to land is granted free of charge to any person in need.",
    "The House of Commons met in public, and the domain was distributed.",
    "BSD and Mozilla software is available in source and binary forms.",
    "You may not use this road except in summer; conditions apply.",
    "Version 3.0 of the software can be found under the table.",
)


def generate_labelled_paragraphs(
    count: int, background: Sequence[str], seed: int
) -> Iterator[tuple[str, set[str]]]:
    """Yield `(paragraph, families)` pairs, mixing zero to two notices with hard negatives, `background` and noise."""
    rng = random.Random(seed)
    for _ in range(count):
        families = rng.sample([*FAMILIES, UNKNOWN], rng.choice((0, 1, 1, 1, 1, 2)))
        parts = [_generate_notice(family, rng) for family in families]
        parts += rng.sample(_HARD_NEGATIVES, rng.choice((0, 0, 1, 3)))
        parts += rng.sample(background, min(rng.choice((0, 1)), len(background)))
        parts += [_generate_noise(rng) for _ in range(rng.choice((0, 0, 2, 8)))]
        yield " ".join(rng.sample(parts, len(parts))), set(families)


def _generate_notice(family: str, rng: random.Random) -> str:
    if family == UNKNOWN:
        phrase = rng.choice(_UNKNOWN_NAMES).format(_generate_random_word(rng))
    else:
        phrase = rng.choice(FAMILIES[family].templates)
        if phrase in FAMILIES[family].sentences or (
            "License" in phrase and rng.random() < 0.15
        ):
            return phrase
    return rng.choice(_NOTICE_TEMPLATES).format(
        name=phrase, version=rng.choice(_VERSIONS)
    )


def _generate_noise(rng: random.Random) -> str:
    return rng.choice(
        (_generate_random_word(rng), str(rng.randrange(5)), rng.choice(_VERSIONS))
    )


def _generate_random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=8))
