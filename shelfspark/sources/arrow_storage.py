"""PyArrow filesystems built from Spark's Hadoop config, for streaming files in tasks without the Hadoop client."""

from collections.abc import Callable, Mapping
from functools import partial

from pyarrow import fs

# Maps Hadoop S3A option names to their PyArrow equivalents.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


def _build_s3_options(
    bucket: str, hadoop_conf: Mapping[str, str]
) -> dict[str, str | bool]:
    def get_option(name: str) -> str:
        return (
            hadoop_conf.get(f"fs.s3a.bucket.{bucket}.{name}")
            or hadoop_conf.get(f"fs.s3a.{name}")
            or ""
        )

    options: dict[str, str | bool] = {
        arrow_name: get_option(name)
        for name, arrow_name in _S3_OPTIONS.items()
        if get_option(name)
    }
    if get_option("connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    if "Anonymous" in get_option("aws.credentials.provider"):
        options["anonymous"] = True
    return options


def resolve_arrow_location(
    folder_uri: str, hadoop_conf: Mapping[str, str]
) -> tuple[Callable[[], fs.FileSystem], str]:
    """Resolve a fully qualified folder URI to a filesystem factory for tasks and a path within that filesystem.

    S3 and Azure endpoints and credentials are read from ``hadoop_conf``, the session's Hadoop configuration.
    HDFS and other filesystems use the cluster's config files and environment, as they do in Spark.
    """
    scheme, _, location = folder_uri.partition(":")
    authority, _, path = (
        location[2:].partition("/")
        if location.startswith("//")
        else ("", "", location[1:])
    )
    match scheme:
        case "file":
            return fs.LocalFileSystem, f"/{path}"
        case "s3" | "s3a":
            return (
                partial(fs.S3FileSystem, **_build_s3_options(authority, hadoop_conf)),
                f"{authority}/{path}",
            )
        case "abfs" | "abfss":
            container, _, host = authority.partition("@")
            account_key = hadoop_conf.get(
                f"fs.azure.account.key.{host}"
            ) or hadoop_conf.get("fs.azure.account.key")
            return (
                partial(
                    fs.AzureFileSystem, host.partition(".")[0], account_key=account_key
                ),
                f"{container}/{path}",
            )
        case "gs":
            return fs.GcsFileSystem, f"{authority}/{path}"
        case _:
            return (
                lambda: fs.FileSystem.from_uri(f"{scheme}://{authority}/")[0]
            ), f"/{path}"
