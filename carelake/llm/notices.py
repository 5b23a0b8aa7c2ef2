"""Licence notices that texts are searched for: short phrases, and the wording of common licences."""

from __future__ import annotations

from dataclasses import dataclass

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Further phrases that identify a notice.
NOTICE_PHRASES = {
    "apache license version 2 0": "apache-2.0",
    "bsd license": "bsd",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "licensed under cc by": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "all rights reserved": "reserved",
}


@dataclass(frozen=True)
class Template:
    """A wording to look for: `keys` must stand as written, other words may differ; without keys, all of it must stand."""

    words: str
    label: str
    keys: tuple[str, ...] = ()


#: The wording of common licence notices, in lower case and without punctuation.
WORDINGS = (
    Template(
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so",
        "mit", ("free of charge", "without restriction"),
    ),
    Template(
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that "
        "the above copyright notice and this permission notice appear in all copies",
        "isc", ("with or without fee",),
    ),
    Template(
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "bsd", ("source and binary forms",),
    ),
    Template(
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
        "bsd-3-clause", ("endorse or promote",),
    ),
    Template(
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
        "you may obtain a copy of the license at",
        "apache-2.0", ("version 2 0", "in compliance with the license"),
    ),
    Template(
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published "
        "by the free software foundation either version 2 of the license or at your option any later version",
        "gpl-2.0", ("gnu general public license", "version 2 of the license"),
    ),
    Template(
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published "
        "by the free software foundation either version 3 of the license or at your option any later version",
        "gpl-3.0", ("gnu general public license", "version 3 of the license"),
    ),
    Template(
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this "
        "file you can obtain one at",
        "mpl", ("source code form", "mpl"),
    ),
    Template(
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or "
        "distribute this software either in source code form or as a compiled binary for any purpose commercial or non commercial and by any means",
        "unlicense", ("public domain",),
    ),
)

TEMPLATES = tuple(Template(words, label) for words, label in (BASE_PHRASES | NOTICE_PHRASES).items()) + WORDINGS
