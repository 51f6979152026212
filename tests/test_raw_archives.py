"""Raw mailing-list archives against a plain Python reading of the same text."""

import datetime as dt

import pytest

from tributary.plans import mail

# Made-up mails for the test: folded and repeated headers, joined lines, a quoted mail start, no subject, no body.
ODD_ARCHIVE = """From dev-return-1 Wed Oct  1 09:05:00 2025
MESSAGE-id: <a@x>
From: Ann <ann@x>
Subject: first
Subject: null
In-Reply-To: null

one =
two
=
 end#


From dev-return-2 Thu Oct 16 10:00:59 2025
Message-ID: <b@x>
From: Bob <bob@x>
Subject: quotes a mail
\tfolded
In-Reply-To: <a@x>
 \t
> From dev-return-3 Thu Oct 16 1
Message-ID: <c@x>
From: Cut <cut@x>
Subject: time cut short

text
From dev-return-4 Thu Oct 16 10:00:00 2025
Message-ID: <d@x>
From: No Subject <d@x>

text
From dev-return-5 Thu Oct 16 10:00:00 2025
Message-ID: <e@x>
From: No Body <e@x>
Subject: empty

From dev-return-6 Thu Oct 16 10:00:00 2025
Message-ID: <f@x>
From: F <f@x>
Subject: separator

a #|# b
"""


def read_plainly(text):
    """The mails of one archive, first by body for each id."""
    for part in text.split("From dev-return")[1:]:
        lines = ("From dev-return" + part).rstrip("\n").split("\n")
        blank = next((i for i, line in enumerate(lines) if all(c <= " " for c in line)), None)
        if blank is None:
            continue
        fields = {}
        for line in lines[1:blank]:
            for name in ("message-id: ", "from: ", "subject: ", "in-reply-to: "):
                if line.lower().startswith(name):
                    fields[name] = line[len(name):]
        try:
            ts = dt.datetime.strptime(lines[0][-24:], "%a %b %d %H:%M:%S %Y")
        except ValueError:
            continue
        body = "".join(line[:-1] if line.endswith("=") else line + "\n" for line in lines[blank:])
        reply_to = fields.get("in-reply-to: ")
        mail = (fields.get("message-id: "), ts, fields.get("from: "), fields.get("subject: "), body,
                None if reply_to == "null" else reply_to)
        if None not in mail[:5]:
            yield mail


def first_by_id(mails):
    found = {}
    for m in sorted(mails, key=lambda m: (m[4], m[1], m[2], m[3], m[5] or "")):
        found.setdefault(m[0], m)
    return found


def writable(m):
    return not any(s in str(f) for f in m for s in ("#|#", "##//##"))


@pytest.fixture(scope="module", params=["stored", "odd"])
def archives(request, spark, data_dir, tmp_path_factory):
    if request.param == "stored":
        return data_dir
    folder = str(tmp_path_factory.mktemp("archives"))
    spark.createDataFrame([("w1", ODD_ARCHIVE), ("w2", ODD_ARCHIVE), ("w3", "")], "file string, text string").write.parquet(
        f"{folder}/mail_archives.parquet")
    return folder


def test_archives_become_mails_and_records(spark, archives):
    texts = [r.text for r in spark.read.parquet(f"{archives}/mail_archives.parquet").collect()]
    mails = [m for t in texts for m in read_plainly(t)]
    assert {r.message_id: tuple(r) for r in mail.ingest_mbox(spark, archives).collect()} == first_by_id(mails)
    rows = mail.mbox_roundtrip(spark, archives).collect()
    assert len(rows) == len({r.message_id for r in rows}) > 0
    assert {r.message_id: tuple(r) for r in rows} == first_by_id(filter(writable, mails))
