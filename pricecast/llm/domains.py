"""Parse URLs and derive a host's registered domain and public suffix."""

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricecast.llm.words import ascii_lower

_AUTHORITY_AND_PATH_PATTERN = "://([^/?#]*+)([^?#]*+)"
_IP_ADDRESS_PATTERN = r"\A(?:\[.*\]|[0-9]+(?:\.[0-9]+){3})\z"
_MAX_HOSTNAME_BYTES = 253

# Common multi-label public suffixes, under which anyone can register a name.
COMMON_SUFFIXES = """
    ac.uk co.uk gov.uk org.uk com.au edu.au gov.au net.au org.au co.nz org.nz ac.jp co.jp ne.jp or.jp
    co.kr com.cn edu.cn gov.cn net.cn org.cn com.hk com.tw com.sg co.id co.in co.il co.za com.ar com.br
    com.mx com.tr com.ua blogspot.com github.io gitlab.io herokuapp.com netlify.app pages.dev
    vercel.app web.app
""".split()


def url_host(url: Column) -> Column:
    """Extract the authority (after the first `://`, up to `/`, `?` or `#`) in ASCII lower case, or "" if absent."""
    return ascii_lower(
        F.regexp_extract(F.coalesce(url, F.lit("")), _AUTHORITY_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`) without normalising it."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _AUTHORITY_AND_PATH_PATTERN, 2)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot. A name over the hostname length limit is replaced by its hash."""
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(?::[0-9]*+)?\z", ""
    )
    return F.when(
        F.octet_length(hostname) > _MAX_HOSTNAME_BYTES, F.sha2(hostname, 256)
    ).otherwise(hostname)


class SuffixRules:
    """Rules in Public Suffix List notation: `co.uk`, `*.ck` and `!www.ck`.

    The longest matching rule takes precedence. If none matches, the last label is the suffix.
    """

    def __init__(self, rules: Iterable[str] = COMMON_SUFFIXES):
        self._by_length: dict[int, list[str]] = {}
        for rule in rules:
            self._by_length.setdefault(rule.count(".") + 1, []).append(rule)

    @classmethod
    def read(cls, path: str) -> "SuffixRules":
        """Load the rules from a local copy of the Public Suffix List."""
        lines = (line.split() for line in Path(path).read_text("utf-8").splitlines())
        return cls(
            tokens[0] for tokens in lines if tokens and not tokens[0].startswith("//")
        )

    def suffix(self, host: Column) -> Column:
        """Return the public suffix of a host from `normalize_host`, or "" for an IP address."""
        suffix = F.when(host.rlike(_IP_ADDRESS_PATTERN), "")
        for n_labels, rules in sorted(self._by_length.items(), reverse=True):
            candidate, parent = (
                F.substring_index(host, ".", -n) for n in (n_labels, n_labels - 1)
            )
            for prefix, lookup_key, result in (
                ("!", candidate, parent),
                ("*.", parent, candidate),
            ):
                if names := [
                    rule.removeprefix(prefix)
                    for rule in rules
                    if rule.startswith(prefix)
                ]:
                    suffix = suffix.when(lookup_key.isin(names), result)
            if n_labels > 1:
                suffix = suffix.when(candidate.isin(rules), candidate)
        return suffix.otherwise(F.substring_index(host, ".", -1))


def registered_domain(host: Column, suffix: Column) -> Column:
    """Return the public suffix plus the preceding label, if any (eTLD+1). IP addresses are returned unchanged."""
    prefix = F.left(host, F.length(host) - F.length(suffix))
    domain = F.concat(F.substring_index(prefix, ".", -2), suffix)
    return F.when(suffix == "", host).otherwise(domain)
