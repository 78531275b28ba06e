"""Labeled phrases and templates used for license detection."""

# Maps license names, matched as consecutive words, to their labels.
LICENSE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Distinctive excerpts from the published licenses and their standard notices.
LICENSE_TEMPLATES = {
    "agpl": ("under the terms of the GNU Affero General Public License",),
    "all-rights-reserved": ("All rights reserved",),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied',
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    "cc-by": ("Creative Commons Attribution 4.0 International",),
    "cc-by-nc": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": (
        "CC0 1.0 Universal",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "gpl": ("under the GNU General Public License", "under the GNU GPL"),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "lgpl": ("under the terms of the GNU Lesser General Public License",),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
