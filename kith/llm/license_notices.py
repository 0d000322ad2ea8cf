"""Built-in templates for common license notices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.llm.tables import create_literal_table

# SPDX identifiers of common licenses.
_SPDX_IDENTIFIERS = (
    "0BSD AGPL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 "
    "CC-BY-NC-4.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 GPL-2.0 GPL-3.0 ISC "
    "LGPL-2.1 LGPL-3.0 MIT MIT-0 MPL-2.0 OFL-1.1 Unlicense Zlib"
).split()

# The standard GNU header template, and the (identifier, name, version) of each GNU license.
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the "
    "License, or (at your option) any later version."
)
_GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)

# The BSD grant, the two clauses both variants share, and the extra clause of BSD-3-Clause.
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met"
)
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission."
)

# (license, template type, text) rows covering SPDX tags, one-line statements and standard headers.
NOTICES = (
    *(
        (spdx_id, "tag", f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _SPDX_IDENTIFIERS
    ),
    ("proprietary", "statement", "All rights reserved."),
    ("MIT", "statement", "under the MIT License"),
    (
        "MIT",
        "header",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    ("Apache-2.0", "statement", "Apache License, Version 2.0"),
    (
        "Apache-2.0",
        "header",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at",
    ),
    ("BSD", "header", _BSD_GRANT),
    ("BSD-2-Clause", "header", f"{_BSD_GRANT}: {_BSD_CLAUSES}"),
    ("BSD-3-Clause", "header", f"{_BSD_GRANT}: {_BSD_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    (
        "ISC",
        "header",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    (
        "MPL-2.0",
        "header",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("GPL-2.0", "statement", "GNU General Public License, version 2"),
    ("GPL-3.0", "statement", "GNU General Public License, version 3"),
    ("LGPL", "statement", "GNU Lesser General Public License"),
    ("AGPL", "statement", "GNU Affero General Public License"),
    (
        "GNU",
        "header",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    *(
        (spdx_id, "header", _GNU_HEADER.format(*header_args))
        for spdx_id, *header_args in _GNU_LICENSES
    ),
    ("CC-BY-4.0", "statement", "CC BY 4.0"),
    ("CC-BY-4.0", "header", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "statement", "CC BY-SA 4.0"),
    (
        "CC-BY-SA-4.0",
        "header",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    ("CC-BY-NC-4.0", "statement", "CC BY-NC 4.0"),
    (
        "CC-BY-NC-4.0",
        "header",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    ("CC0-1.0", "statement", "CC0 1.0 Universal"),
    (
        "Unlicense",
        "header",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def standard_notices(spark: SparkSession) -> DataFrame:
    """Return the built-in notices as a DataFrame of ``license, template, text``."""
    return create_literal_table(spark, NOTICES, "license", "template", "text")
