"""Phrases and notice templates used for license detection."""

# (label, phrase) pairs, matched wherever the phrase's words appear consecutively.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# (license family, sentence) pairs taken from common license notices.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    (
        "apache",
        "Licensed to the Apache Software Foundation under one or more contributor license agreements.",
    ),
    ("bsd", "Released under the BSD License."),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by", "Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND"),
    ("cc-by-nc-nd", "Creative Commons Attribution-NonCommercial-NoDerivatives License"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike License"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "GNU General Public License"),
    ("gpl", "Licensed under the GNU GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License."),
    ("mit", "Licensed under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "proprietary",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
    (
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
)
