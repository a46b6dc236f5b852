"""Tables on an S3-compatible object store."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from pulsemill.sources import filesystem

_STATIC_CREDENTIALS_PROVIDER = "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider"
_DEFAULT_CREDENTIALS_PROVIDER = (
    "software.amazon.awssdk.auth.credentials.DefaultCredentialsProvider"
)


@dataclass(frozen=True)
class ObjectStore:
    """A bucket accessed through the S3A connector. Requires the ``hadoop-aws`` package.

    Attributes:
        bucket: The bucket that holds the tables.
        endpoint: A custom endpoint with path-style access. None uses the provider's default.
        access_key: With ``secret_key``, static credentials. None uses the default credential chain.
        secret_key: See ``access_key``.
    """

    bucket: str
    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        if bool(self.access_key) != bool(self.secret_key):
            raise ValueError("Give both the access key and the secret key, or neither.")

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "ObjectStore | None":
        """Build a store from ``PULSEMILL_STORE_*`` variables; return None if no bucket is set."""
        bucket = environment.get("PULSEMILL_STORE_BUCKET")
        if not bucket:
            return None
        return cls(
            bucket,
            environment.get("PULSEMILL_STORE_ENDPOINT"),
            environment.get("PULSEMILL_STORE_ACCESS_KEY"),
            environment.get("PULSEMILL_STORE_SECRET_KEY"),
        )

    @property
    def root(self) -> str:
        """The bucket's root URI, for use with readers and writers."""
        return f"s3a://{self.bucket}"

    def hadoop_options(self) -> dict[str, str]:
        """Return the S3A options, scoped to this bucket so that multiple stores can coexist."""
        options = {
            "aws.credentials.provider": (
                _STATIC_CREDENTIALS_PROVIDER
                if self.access_key
                else _DEFAULT_CREDENTIALS_PROVIDER
            )
        }
        if self.access_key:
            options |= {"access.key": self.access_key, "secret.key": self.secret_key}
        if self.endpoint:
            options |= {"endpoint": self.endpoint, "path.style.access": "true"}
        return {
            f"fs.s3a.bucket.{self.bucket}.{name}": value
            for name, value in options.items()
        }

    def connect(self, spark: SparkSession) -> str:
        """Configure a running session to access the bucket, and return :attr:`root`."""
        filesystem.configure(spark, self.hadoop_options())
        return self.root
