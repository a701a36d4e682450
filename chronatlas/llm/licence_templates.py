"""Licence notice templates and the key phrases required to match each one."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice. ``key_phrases`` are excerpts of ``text`` and default to the full text."""

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


# The shortest common mentions of three licences.
MENTIONS = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Standard notice text, as published by the licence stewards.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("permission is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "apache-2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        ("apache.org/licenses/LICENSE-2.0",),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("permission to use, copy, modify", "with or without fee"),
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software", "public domain"),
    ),
    *(
        Template(
            label, text.format(name, version), (f"GNU {name} Public License", version)
        )
        for label, name, version in (
            ("gpl-2", "General", "version 2"),
            ("gpl-3", "General", "version 3"),
            ("lgpl-2.1", "Lesser General", "version 2.1"),
            ("lgpl-3", "Lesser General", "version 3"),
            ("agpl-3", "Affero General", "version 3"),
        )
        for text in (
            "licensed under the GNU {} Public License, {}",
            "you can redistribute it and/or modify it under the terms of the GNU {} Public License "
            "as published by the Free Software Foundation, either {} of the License",
        )
    ),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc0", "CC0 1.0"),
    Template("all-rights-reserved", "All rights reserved"),
    *(
        Template(label, f"SPDX-License-Identifier: {identifier}")
        for label, identifier in (
            ("mit", "MIT"),
            ("apache-2", "Apache-2.0"),
            ("bsd", "BSD"),
            ("mpl-2", "MPL-2.0"),
            ("gpl-2", "GPL-2.0"),
            ("gpl-3", "GPL-3.0"),
        )
    ),
)

TEMPLATES = MENTIONS + NOTICES
