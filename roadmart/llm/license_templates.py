"""The names and standard notices of common licences."""

from __future__ import annotations

import re
from dataclasses import dataclass

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Lowercase licence text to search for. Braces mark the key phrases, which must match word for word.

    A `mention` contains only the licence's name, which is weaker evidence than a notice.
    """

    label: str
    text: str
    mention: bool = False

    def words(self) -> list[str]:
        """Return the template's words in order."""
        return re.findall(WORD_PATTERN, self.text)

    def key_phrases(self) -> list[range]:
        """Return the range of word positions covered by each key phrase."""
        phrases = [
            range(
                *(
                    len(re.findall(WORD_PATTERN, self.text[:char_offset]))
                    for char_offset in match.span()
                )
            )
            for match in re.finditer(r"\{.*?\}", self.text)
        ]
        if not phrases or not all(phrases):
            raise ValueError(
                f"The template for {self.label} needs key phrases with words"
            )
        return phrases


# Common names of four licence families.
MENTIONS = (
    Template("gpl", "{gnu general public license}", mention=True),
    Template("apache", "{apache license}", mention=True),
    Template("cc-by", "{cc by}", mention=True),
    Template("mit", "{mit license}", mention=True),
)

# Standard notices, as worded in the licences themselves, and their common short forms.
NOTICES = (
    Template("agpl-3.0", "under the terms of the {gnu affero general public license}"),
    Template("apache-2.0", "licensed under the {apache license, version 2.0}"),
    Template("apache-2.0", "{spdx-license-identifier: apache-2.0}"),
    Template(
        "bsd",
        "{redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template("cc-by-4.0", "licensed under {cc by 4.0}"),
    Template(
        "cc-by-4.0",
        "licensed under a {creative commons attribution 4.0} international license",
    ),
    Template("cc-by-nc-4.0", "licensed under {cc by-nc 4.0}"),
    Template(
        "cc-by-nc-4.0",
        "licensed under a {creative commons attribution-noncommercial 4.0} international license",
    ),
    Template("cc-by-sa-4.0", "licensed under {cc by-sa 4.0}"),
    Template(
        "cc-by-sa-4.0",
        "licensed under a {creative commons attribution-sharealike 4.0} international license",
    ),
    Template("cc0-1.0", "{cc0 1.0} universal public domain dedication"),
    Template("gpl-2.0", "licensed under the {gnu general public license, version 2}"),
    Template(
        "gpl-2.0",
        "under the terms of the {gnu general public license} as published by the free software foundation, "
        "either {version 2} of the license",
    ),
    Template("gpl-3.0", "licensed under the {gnu general public license, version 3}"),
    Template(
        "gpl-3.0",
        "under the terms of the {gnu general public license} as published by the free software foundation, "
        "either {version 3} of the license",
    ),
    Template(
        "isc",
        "permission to use, copy, modify, and/or distribute this software {for any purpose with or without fee} "
        "is hereby granted",
    ),
    Template("lgpl", "under the terms of the {gnu lesser general public license}"),
    Template(
        "mit",
        "{permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        "{associated documentation files}",
    ),
    Template("mit", "released under the {mit license}"),
    Template("mit", "{spdx-license-identifier: mit}"),
    Template(
        "mpl-2.0",
        "this source code form is subject to the terms of the {mozilla public license}, v. {2.0}",
    ),
    Template(
        "unlicense",
        "this is {free and unencumbered software} released into the {public domain}",
    ),
)

TEMPLATES = (*MENTIONS, *NOTICES)
