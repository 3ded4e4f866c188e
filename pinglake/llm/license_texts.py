"""Templates for license detection, as (label, text) pairs."""

# The names of three license families.
PHRASES = (
    ("mit", "MIT License"),
    ("apache", "Apache License"),
    ("gpl", "General Public License"),
)

_GNU_NAMES = {
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
}
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {} as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version."
)
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-sa": "Attribution-ShareAlike",
}

# The standard notices and grants of common licenses.
NOTICES = (
    ("all-rights-reserved", "All rights reserved."),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:",
    ),
    *[
        (f"cc-{code}", f"CC {code} {version}.0")
        for code in _CREATIVE_COMMONS
        for version in (2, 3, 4)
    ],
    *[
        (f"cc-{code}", f"Creative Commons {name}")
        for code, name in _CREATIVE_COMMONS.items()
    ],
    ("cc0", "CC0 1.0"),
    *_GNU_NAMES.items(),
    *[(label, _GNU_NOTICE.format(name)) for label, name in _GNU_NAMES.items()],
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    ("mpl", "Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
