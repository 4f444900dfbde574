"""Text templates matched by the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text and its label.

    Without ``key_words``, the text must match word for word. With them, fuzzy matches are accepted as long as every
    keyword is present.
    """

    label: str
    text: str
    key_words: str = ""


# Phrases that match anywhere in a document.
PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Standard notices and opening sentences of common public licenses.
NOTICES = (
    Template(
        "agpl", "under the terms of the GNU Affero General Public License", "affero"
    ),
    Template(
        "apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "redistribution",
    ),
    Template(
        "cc-by",
        "licensed under a Creative Commons Attribution license",
        "commons attribution",
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version",
        "gnu 3",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        "fee",
    ),
    Template(
        "lgpl", "under the terms of the GNU Lesser General Public License", "lesser"
    ),
    Template("mit", "Released under the MIT License", "mit license"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "permission",
    ),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "mozilla 2",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        "unencumbered",
    ),
)
