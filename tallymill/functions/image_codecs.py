"""JVM-side decoding of image files stored in a binary column.

Spark's image data source only reads files, one per image. This module calls the same Java runtime
codecs through a small Java UDF, ``DecodeImage.java``. It is compiled on first use with Janino,
which ships with Spark, so there is no build step and nothing to install on the executors.
"""

from __future__ import annotations

import io
import zipfile
from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallymill.scratch import make_scratch_path
from tallymill.sources import filesystem

_UDF_NAME = "tallymill_decode_image"
_IMAGE_SCHEMA = "struct<height: int, width: int, channels: int, pixels: array<int>>"


def _register_udf(spark: SparkSession) -> None:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath("DecodeImage.java").read_text())
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
    jar_path = filesystem.create(
        spark, f"{make_scratch_path(spark, 'codecs')}.jar", buffer.getvalue()
    )
    spark.sql(f'ADD JAR "{jar_path}"')
    # registerJavaFunction requires a generic signature, which Janino does not emit.
    decoder = compiler.getClassLoader().loadClass("tallymill.DecodeImage").newInstance()
    return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(_IMAGE_SCHEMA)
    spark._jsparkSession.udf().register(_UDF_NAME, decoder, return_type)


def decode_image(spark: SparkSession, content: Column) -> Column:
    """Decode PNG, JPEG or BMP bytes into a struct of ``height``, ``width``, ``channels`` and ``pixels``.

    Greyscale PNGs and JPEGs have one channel; all other images are RGB. Alpha is dropped.
    The result is null for truncated, corrupt or unsupported files, and for images larger
    than 2 ** 26 pixels, which would produce a row approaching a gigabyte.
    """
    if not spark.catalog.functionExists(_UDF_NAME):
        _register_udf(spark)
    return F.call_function(_UDF_NAME, content)
