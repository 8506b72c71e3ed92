"""Notice templates for each licence family, built from its names and standard sentences."""

from typing import NamedTuple

PROPRIETARY = "proprietary"


class LicenceFamily(NamedTuple):
    """A licence family's SPDX `identifiers`, common `names` and boilerplate `sentences`."""

    identifiers: tuple[str, ...] = ()
    names: tuple[str, ...] = ()
    sentences: tuple[str, ...] = ()


def _build_gnu_family(code: str, title: str) -> LicenceFamily:
    return LicenceFamily(
        (code, f"{code}v2", f"{code}v3"),
        (f"GNU {title}", f"GNU {code}", code, f"{code}v2", f"{code}v3"),
        (
            f"you can redistribute it and/or modify it under the terms of the GNU {title}",
            f"You should have received a copy of the GNU {title}",
            f"See the GNU {title} for more details",
            f"GNU {title} Version",
        ),
    )


def _build_creative_commons_family(code: str, title: str) -> LicenceFamily:
    return LicenceFamily(
        (f"CC-{code}",),
        (f"CC {code}", f"Creative Commons {title}", f"Creative Commons {code}"),
        (f"creativecommons.org/licenses/{code}",),
    )


# Public names and wording of common licences. Case, punctuation and versions do not matter.
FAMILIES = {
    "MIT": LicenceFamily(
        ("MIT",),
        ("MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software",
        ),
    ),
    "Apache": LicenceFamily(
        ("Apache",),
        ("Apache License", "Apache Software License", "Apache 2.0"),
        (
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
            " agreements",
            "Apache License, Version 2.0",
            "apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenceFamily(
        ("BSD",),
        (
            "BSD License",
            "BSD 2-Clause",
            "BSD 3-Clause",
            "3-Clause BSD",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of"
            " conditions and the following disclaimer",
        ),
    ),
    "ISC": LicenceFamily(
        ("ISC",),
        ("ISC License",),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted",
        ),
    ),
    "MPL": LicenceFamily(
        ("MPL",),
        ("Mozilla Public License", "MPL"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License",
            "If a copy of the MPL was not distributed with this file",
        ),
    ),
    "EPL": LicenceFamily(
        ("EPL",), ("Eclipse Public License", "EPL"), ("eclipse.org/legal/epl",)
    ),
    "GPL": _build_gnu_family("GPL", "General Public License"),
    "LGPL": _build_gnu_family("LGPL", "Lesser General Public License"),
    "AGPL": _build_gnu_family("AGPL", "Affero General Public License"),
    "CC-BY": _build_creative_commons_family("BY", "Attribution"),
    "CC-BY-SA": _build_creative_commons_family("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND": _build_creative_commons_family("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC": _build_creative_commons_family("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA": _build_creative_commons_family(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND": _build_creative_commons_family(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "public-domain": LicenceFamily(
        ("CC0", "Unlicense"),
        ("CC0", "Unlicense", "Creative Commons Zero"),
        (
            "This is free and unencumbered software released into the public domain",
            "dedicated to the public domain",
            "work is in the public domain",
        ),
    ),
    PROPRIETARY: LicenceFamily(
        sentences=(
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "Proprietary and confidential",
            "No part of this publication may be reproduced",
        )
    ),
}

# Format strings that turn a licence name or identifier into a notice.
GRANTS = (
    "under {}",
    "under the {}",
    "under a {}",
    "under the terms of the {}",
    "governed by a {}",
)
TAGS = ("SPDX-License-Identifier: {}", "License: {}")

# Prefixes and suffixes used to vary synthetic notices.
SUBJECTS = (
    "",
    "",
    "This work is",
    "This software is",
    "The content is",
    "Copyright (c) 2020.",
)
VERBS = (
    "licensed",
    "licensed",
    "released",
    "distributed",
    "published",
    "made available",
)
ENDINGS = (
    "",
    "",
    "",
    "2.0",
    "4.0 International License",
    "version 3",
    "v2 or later",
    "license",
)

# Training examples for the unknown class: licences outside the listed families, and synthetic
# sentences that only share vocabulary with a licence.
OTHER_LICENCES = LicenceFamily(
    ("Zlib", "OFL"),
    (
        "Artistic License",
        "Boost Software License",
        "Microsoft Public License",
        "same license",
    ),
)
HARD_NEGATIVES = (
    "They studied at MIT and later taught there",
    "The Apache web server runs under a separate account",
    "The general public was not told",
    "They lost their driving license under the new law",
    "The seats are all reserved and the rights were sold",
    "Human rights are protected under the terms of the treaty",
    "The letter was sent by mail with a cc to the office",
    "The House of Commons praised the creative work",
    "The eclipse drew a large public",
    "GNU tools also run on BSD systems",
    "Mozilla released version 3 of the software",
    "The domain name is public",
    "Permission to use the hall is granted free of charge",
    "See the documentation for more details and a copy of the source code",
)


def templates(family: LicenceFamily) -> list[str]:
    """Return all templates that can confirm a match for `family`."""
    grants = [grant.format(name) for name in family.names for grant in GRANTS]
    tags = [tag.format(identifier) for identifier in family.identifiers for tag in TAGS]
    return [*grants, *tags, *family.sentences]
