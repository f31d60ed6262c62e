"""Notice templates for the licence scan. Matching ignores case and punctuation."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice and the key phrases that a text must contain verbatim to match it.

    A template without key phrases is a mention: it must match in full, and every occurrence is counted.
    """

    label: str
    notice: str
    key_phrases: tuple[str, ...] = ()


MENTIONS = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# GNU licences as (label, name, version).
_GNU = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Creative Commons licences as (short name, long name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# The standard headers and opening sentences of common public licences, labelled by SPDX identifier.
NOTICES = (
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template("mit", "Released under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        ("hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *(
        Template(label, wording.format(name, version), (name, f"version {version}"))
        for label, name, version in _GNU
        for wording in (
            "Licensed under the {}, version {}",
            "under the terms of the {} as published by the Free Software Foundation, either version {} of the License",
        )
    ),
    *(
        Template(
            f"cc-{short.lower()}-{version}",
            f"Licensed under {name} {version}",
            (f"{name} {version}",),
        )
        for short, long in _CREATIVE_COMMONS
        for name in (f"CC {short}", f"Creative Commons {long}")
        for version in ("3.0", "4.0")
    ),
)
