"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license label, its text and a similarity threshold; 1 requires a word-for-word match."""

    label: str
    text: str
    min_similarity: float = 0.75


# Short phrases that name a license.
PHRASE_TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license", 1.0),
    LicenseTemplate("apache-2", "Apache License, Version 2", 1.0),
    LicenseTemplate("cc-by-nc", "CC BY-NC", 1.0),
)

# Standard notices and opening grant clauses of public licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved", 1.0),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    LicenseTemplate("cc-by-sa", "CC BY-SA", 1.0),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2", 1.0),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3", 1.0),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
