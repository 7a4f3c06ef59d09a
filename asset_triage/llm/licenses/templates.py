"""Default phrases and templates for license detection."""

from __future__ import annotations

import re
from dataclasses import dataclass

from asset_triage.llm.expressions import PLAIN_WORD_PATTERN


@dataclass(frozen=True)
class Notice:
    """A notice text and the label of the license it identifies."""

    label: str
    text: str

    @property
    def words(self) -> list[str]:
        """The words of the text, with A-Z lowercased."""
        return re.findall(PLAIN_WORD_PATTERN, self.text.encode().lower().decode())


# Phrases require an exact word-for-word match.
PHRASES = (
    Notice("cc-by", "cc by"),
    Notice("gpl", "general public license"),
    Notice("reserved", "all rights reserved"),
)

# Names of common licenses and sentences from their public texts, matched as sets of words. Names
# have at most four words, so a threshold of 0.8 still requires the word that distinguishes them.
TEMPLATES = (
    Notice("agpl", "Affero General Public License"),
    Notice("apache-2.0", "Apache License, Version 2"),
    Notice("apache-2.0", "SPDX-License-Identifier: Apache"),
    Notice(
        "apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License "
        'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    Notice("bsd", "under the BSD License"),
    Notice("bsd", "SPDX-License-Identifier: BSD"),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Notice("cc-by", "Creative Commons Attribution"),
    Notice("cc-by", "Licensed under CC BY"),
    Notice("cc-by-nc", "CC BY-NC"),
    Notice("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Notice("cc-by-sa", "CC BY-SA"),
    Notice("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Notice("cc0", "CC0 Public Domain Dedication"),
    Notice("gfdl", "GNU Free Documentation License"),
    Notice("gpl", "GNU General Public License"),
    Notice("gpl", "SPDX-License-Identifier: GPL"),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted",
    ),
    Notice("lgpl", "Lesser General Public License"),
    Notice("mit", "under the MIT License"),
    Notice("mit", "SPDX-License-Identifier: MIT"),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Notice("mpl", "Mozilla Public License"),
    Notice("reserved", "All rights reserved"),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
