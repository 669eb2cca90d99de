"""Text templates for licence detection.

Words in braces are key phrases, which must match exactly and at the same relative positions. The other words only
contribute to the score. Between two key phrases they may be substituted, but not inserted or deleted.
"""

# The plain names of three licence families.
NAME_TEMPLATES = (
    ("mit", "{MIT license}"),
    ("apache", "{Apache license}"),
    ("gpl", "{General Public License}"),
)

# Excerpts from licence texts and standard notices, and their SPDX tags.
NOTICE_TEMPLATES = (
    ("agpl", "GNU {Affero General Public License}"),
    ("agpl", "{SPDX-License-Identifier: AGPL}"),
    ("all-rights-reserved", "{All rights reserved}"),
    (
        "apache-2.0",
        "Licensed under the {Apache License}, Version {2.0} (the License); you may not use this file",
    ),
    ("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    (
        "bsd",
        "{Redistribution and use} in {source and binary forms}, with or without modification, are permitted",
    ),
    ("bsd", "{SPDX-License-Identifier: BSD}"),
    ("cc-by", "Licensed under {CC BY 4.0}"),
    ("cc-by", "{Creative Commons Attribution 4.0} International License"),
    ("cc-by-nc", "Licensed under {CC BY-NC} 4.0"),
    (
        "cc-by-nc",
        "{Creative Commons Attribution-NonCommercial} 4.0 International License",
    ),
    ("cc-by-nd", "Licensed under {CC BY-ND} 4.0"),
    ("cc-by-sa", "Licensed under {CC BY-SA} 4.0"),
    ("cc-by-sa", "{Creative Commons Attribution-ShareAlike} 4.0 International License"),
    ("cc0", "{CC0 1.0} Universal"),
    ("gpl", "{SPDX-License-Identifier: GPL}"),
    ("gpl-2.0", "GNU {General Public License, version 2}"),
    (
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation; either {version 2}",
    ),
    ("gpl-3.0", "GNU {General Public License, version 3}"),
    (
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, either {version 3}",
    ),
    (
        "isc",
        "{Permission to use, copy, modify, and/or distribute} this software for any purpose {with or without fee}",
    ),
    ("lgpl", "GNU {Lesser General Public License}"),
    ("lgpl", "{SPDX-License-Identifier: LGPL}"),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy} of this software",
    ),
    ("mit", "{SPDX-License-Identifier: MIT}"),
    ("mpl", "subject to the terms of the {Mozilla Public License}"),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)
